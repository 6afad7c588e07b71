"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
INSULTS = ("nitwit", "dunce", "buffoon", "halfwit")

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CLASHING_COLUMNS = (
    "row_key",
    "doc",
    "size",
    "copies",
    "position",
    "fingerprint",
    "block",
    "start",
    "words",
    "n_words",
    "kept",
    "score",
    "floor",
    "label",
    "payload",
    "content",
    "license_matches",
    "pii_spans",
    "_salt",
    "odd.name",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "bor",
    "il",
    "que",
    "ña",
    "ost",
    "vei",
)


def random_text(num_words: int, seed: int) -> str:
    """Generate text from random pseudo-words, so that repeated word trigrams are unlikely."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


# Covers null, empty, whitespace-only and very long text, duplicate texts and rows, and duplicate and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, random_text(30_000, 4)),
    (5, random_text(80, 5)),
    (6, random_text(80, 5)),
    (7, random_text(70, 7)),
    (7, random_text(70, 7)),
    (8, random_text(60, 8)),
    (8, random_text(60, 9)),
    (None, random_text(80, 5)),
    (None, random_text(55, 10)),
    (-(2**63), "Ünï cödé 漢字 🙂\x00"),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows spread across multiple partitions."""
    return make_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS),
        F.expr("map(1, 2) AS tags"),
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def make_labelled_rows(count: int) -> list[tuple[int, str, int]]:
    """Build `(doc_id, text, toxic)` rows in which every fourth document contains two insults."""
    rng = random.Random(0)
    insults_per_doc = [
        rng.sample(INSULTS, 2) if doc_id % 4 == 0 else [] for doc_id in range(count)
    ]
    return [
        (doc_id, " ".join([random_text(60, doc_id), *insults]), int(bool(insults)))
        for doc_id, insults in enumerate(insults_per_doc)
    ]


def write_corpus(folder: Path, docs: list[tuple], labels: list[tuple]) -> str:
    """Write the corpus tables as Parquet from `(doc_id, text, source)` and `(doc_id, toxic)` rows."""
    int64, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": int64,
                "text": string,
                "source": string,
                "lang": string,
                "n_chars": int64,
            },
            [(*row, None, None if row[1] is None else len(row[1])) for row in docs],
        ),
        "labels": ({"doc_id": int64, "toxic": pa.int32()}, labels),
        "pages": ({"page_id": int64, "html": string, "url": string}, docs),
        "embeddings": ({"vec_id": int64, "embedding": pa.list_(pa.float32())}, []),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
