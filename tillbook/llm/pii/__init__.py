"""Format-preserving pseudonymization of PII in text.

Card numbers, IBANs, phone and social security numbers, IP addresses and dates are validated, then mapped by a
keyed permutation to valid values of the same format. Email addresses and credentials are permuted character for
character. The mapping is deterministic, so documents remain linkable without a lookup table or a shuffle.
Anyone with the secret can reverse it.
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import map_texts
from tillbook.llm.pii.feistel import FeistelCipher
from tillbook.llm.pii.formats import PII_FORMATS

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)

# Every PII format contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = "[0-9@=:]|A[KS]IA"

# A value must not be part of a longer word or number, except that a date may be followed by a time.
_BEFORE = "(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"

_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class _Rewriter:
    def __init__(self, cipher: FeistelCipher, kinds: Collection[str]) -> None:
        if not kinds or set(kinds) - PII_KINDS:
            raise ValueError(f"kinds must be some of {sorted(PII_KINDS)}")
        selected = [
            pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds
        ]
        self._cipher = cipher
        self._formats = [
            (pii_format, re.compile(f"(?:{pii_format.pattern}){_AFTER}", re.ASCII))
            for pii_format in selected
        ]
        self._any = re.compile(
            f"{_BEFORE}(?:{'|'.join(pii_format.pattern for pii_format in selected)}){_AFTER}",
            re.ASCII,
        )

    def _values(self, text: str) -> Iterator[tuple[str, re.Match, str]]:
        """Yield the kind, regex match and pseudonym of each valid PII value."""
        pos = 0
        while candidate := self._any.search(text, pos):
            pos = candidate.start() + 1
            for pii_format, pattern in self._formats:
                match = pattern.match(text, candidate.start())
                if match and (pseudonym := pii_format.permute(match[0], self._cipher)):
                    yield pii_format.kind, match, pseudonym
                    pos = match.end()
                    break

    def _rewrite(self, text: str) -> tuple[str | None, list[tuple]]:
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for kind, match, pseudonym in self._values(text):
            parts += [text[read_pos : match.start()], pseudonym]
            start = write_pos + match.start() - read_pos
            read_pos = match.end()
            write_pos = start + len(pseudonym)
            spans.append((kind, start, write_pos))
        return "".join([*parts, text[read_pos:]]) if spans else None, spans

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Rewrite a batch of texts. Unchanged texts are returned as null to avoid serializing them back."""
        rewritten = [None] * len(texts)
        spans = [()] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            rewritten[row], spans[row] = self._rewrite(texts[row].as_py())
        fields = [pa.array(rewritten, pa.string()), pa.array(spans, _SPANS_ARROW_TYPE)]
        return pa.StructArray.from_arrays(fields, ["text", "spans"])


def _rewrite_pii(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str], spans: str | None
) -> DataFrame:
    result = map_texts(_Rewriter(cipher, kinds), _RESULT_SCHEMA)
    return docs.withColumns(
        {"text": F.coalesce(result["text"], "text")}
        | ({spans: result["spans"]} if spans else {})
    )


def pseudonymize(
    docs: DataFrame,
    secret: str | bytes,
    kinds: Collection[str] = PII_KINDS,
    spans: str | None = "pii_spans",
) -> DataFrame:
    """Replace the PII in `text`, and add a column named by `spans` with each pseudonym's kind, start and end.

    Spans are zero-based, end-exclusive code point offsets into the new text. Null and empty texts, and texts with
    no valid PII, are unchanged and have no spans. Long texts are never truncated. All rows, including duplicates,
    are preserved with their other columns, and empty input gives empty output.
    """
    return _rewrite_pii(docs, FeistelCipher(secret), kinds, spans)


def depseudonymize(
    docs: DataFrame, secret: str | bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymize`. All-numeric dates stay zero-padded, and day/month/year dates may be misparsed."""
    return _rewrite_pii(docs, FeistelCipher(secret, inverse=True), kinds, None)
