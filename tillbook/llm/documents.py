"""Shared helpers for corpus operators: word splitting, Arrow UDFs over text and joining per-row decisions.

A documents DataFrame has an integer `doc_id`, a string `text` and any number of other columns. An operator that
adds a column overwrites any existing column of that name, and is unaffected by other input columns.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, quoted
from tillbook.llm.arrays import split_by_weight

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python workers process about this many bytes of text at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2**20

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def words_of(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Prepare text for Python UDFs by replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `BATCH_BYTES` unless the session already sets one. Results are unaffected.

    Spark's default suits short rows. With long texts, each task holds several off-heap copies of a full batch.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into slices of about `SLICE_BYTES`, keeping each text intact."""
    return split_by_weight(texts, pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the text column, after cleaning it with `sanitize_text`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null join key that matches identical rows and distinguishes others with the same `doc_id`."""
    non_text_columns = [quoted(name) for name in docs.columns if name != "text"]
    digest = F.xxhash64(F.to_json(F.struct(*non_text_columns)), "text")
    # Cast to nullable fields to match the stored schema. Joining on mismatched key types would shuffle twice.
    return (
        F.struct("doc_id", digest)
        .cast("struct<doc_id: long, digest: long>")
        .alias("row_key")
    )


def join_decisions_to_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to its full document as the struct `doc`. `decisions` must be unique on `row_key`.

    Decisions are computed on narrow rows, so this is the only step that shuffles the document text.
    """
    deduplicated_docs = docs.select(
        row_key(docs), F.struct("*").alias("doc")
    ).dropDuplicates(["row_key"])
    return deduplicated_docs.join(decisions, "row_key")
