"""Command-line entry point for the corpus jobs: `python -m tillbook.llm JOB --input FOLDER [options]`."""

import sys
from collections.abc import Sequence

from tillbook import cli
from tillbook.llm.jobs import JOBS

OPTION_HELP = {
    "output": "a new location for the archive",
    "k": "how many matches to list for each query",
    "query_step": "the vectors whose id this divides are the queries",
    "tokenizer_file": "a byte-level BPE file of the tokenizers library, if not the one in $TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    return cli.main(argv, {job.__name__: job for job in JOBS}, OPTION_HELP)


if __name__ == "__main__":
    sys.exit(main())
