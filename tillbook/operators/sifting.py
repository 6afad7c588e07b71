"""Bloom-style prefiltering that reduces shuffle volume by splitting off rows that cannot match.

The target keys are hashed into a fixed-size bitmap, which can be broadcast regardless of table size. A row whose
bit is unset cannot match any key. A set bit may be a false positive, so those rows still go through the exact
operation. A more saturated bitmap filters out fewer rows but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillbook.functions.columns import quoted
from tillbook.storage import materialize

# Bitmap size in 64-bit words. Three million keys set about 5% of the bits.
BITMAP_WORDS = 2**20


def _hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys)).alias("_hash")


def _split_by_hash_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    bitmap = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed = (
        rows.select("*", _hash(keys))
        .withColumn("_word", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
    )
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    columns = list(map(quoted, rows.columns))
    return probed.filter(is_set).select(*columns), probed.filter(~is_set).select(
        *columns
    )


def split_match_candidates(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and non-matches in `table`. Keys are null-safe and must have the same types."""
    return _split_by_hash_filter(rows, keys, table.select(_hash(keys)))


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates on `keys` and unique rows. `rows` is evaluated three times.

    In the unique rows, -0.0 is normalized to 0.0 to match the output of a group-by.
    """
    duplicate_hashes = rows.groupBy(_hash(keys)).count().filter("count > 1")
    candidates, unique_rows = _split_by_hash_filter(rows, keys, duplicate_hashes)
    float_fields = [
        field
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    normalized_floats = {
        field.name: F.col(quoted(field.name)) + F.lit(0).cast(field.dataType)
        for field in float_fields
    }
    return candidates, (
        unique_rows.withColumns(normalized_floats) if float_fields else unique_rows
    )
