"""Union the raw feeds, normalize missing values and deduplicate rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from tillbook.functions.columns import alias_columns, quoted
from tillbook.operators.joins import is_broadcastable
from tillbook.operators.shaping import union_by_name
from tillbook.operators.sifting import split_duplicate_candidates
from tillbook.schemas import DATE_CELL

DIGEST_COLUMNS = ("digest_high", "digest_low")

_MASK_BITS = 32


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add the lineage column `source`."""
    return df.withColumn("source", F.lit(name))


def union_sources(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, tagging each row with its feed name. Columns align by name; missing ones are null."""
    return union_by_name(tag_source(df, name) for name, df in feeds.items())


def _flatten_values_sql(path: str, data_type: DataType) -> list[str]:
    """Return SQL expressions for a column's values, one per field for a struct, converting NaN to null."""
    if isinstance(data_type, StructType):
        return [
            _null_if_missing_sql(f"{path}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    return [
        (
            f"nanvl({path}, NULL)"
            if isinstance(data_type, (DoubleType, FloatType))
            else path
        )
    ]


def _null_if_missing_sql(path: str, data_type: DataType) -> str:
    values = _flatten_values_sql(path, data_type)
    if not isinstance(data_type, StructType):
        return values[0]
    any_not_null = " OR ".join(f"{value} IS NOT NULL" for value in values)
    fields = ", ".join(
        f"{value} AS {quoted(name)}" for name, value in zip(data_type.names, values)
    )
    return f"if({any_not_null}, struct({fields}), NULL)"


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace NaNs, and structs whose fields are all missing, with null."""
    column_types = [(quoted(field.name), field.dataType) for field in df.schema]
    return df.selectExpr(
        *(
            f"{_null_if_missing_sql(name, data_type)} AS {name}"
            for name, data_type in column_types
        )
    )


def row_digest(schema: StructType, columns: Iterable[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the columns as two 64-bit halves, keyed by `DIGEST_COLUMNS`.

    Missing values hash equally. The probability of a collision among a trillion rows is about 1 in 10^15.
    """
    values = [
        value
        for name in sorted(columns)
        for value in _flatten_values_sql(quoted(name), schema[name].dataType)
    ]
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_bits = [
        f"if({value} IS NULL, {1 << index % _MASK_BITS}L, 0L)"
        for index, value in enumerate(values)
    ]
    null_masks = [
        " | ".join(null_bits[start : start + _MASK_BITS])
        for start in range(0, len(null_bits), _MASK_BITS)
    ]
    hash_inputs = ", ".join(null_masks + values)
    return {
        name: F.expr(f"xxhash64({seed}, {hash_inputs})")
        for seed, name in enumerate(DIGEST_COLUMNS)
    }


def _select_with_digest(df: DataFrame, keep: Sequence[str] | None) -> DataFrame:
    """Select the `keep` columns and a digest of the remaining ones, normalizing missing values."""
    hashed_columns = (
        [] if keep is None else [name for name in df.columns if name not in keep]
    )
    if hashed_columns:
        df = df.select(*keep, *alias_columns(row_digest(df.schema, hashed_columns)))
    return normalize_missing_values(df)


def drop_exact_duplicates(
    df: DataFrame, keep: Sequence[str] | None = None, sift: bool = False
) -> DataFrame:
    """Deduplicate rows on all columns, treating missing values as equal.

    Each task deduplicates locally before the shuffle, so a heavily duplicated row does not become a hot key.
    `keep` lists the columns to return. The others are still compared, but only their digest is shuffled.
    `sift` suits wide, file-backed data: a large table is scanned three times, but only duplicate candidates
    are shuffled.
    """
    normalized_df = _select_with_digest(df, keep)
    if not sift or is_broadcastable(df):
        return normalized_df.distinct().drop(*DIGEST_COLUMNS)
    candidates_df, unique_df = split_duplicate_candidates(
        normalized_df, normalized_df.columns
    )
    return union_by_name([unique_df, candidates_df.distinct()]).drop(*DIGEST_COLUMNS)


def deduplicate_with_counts(
    df: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate like `drop_exact_duplicates`, adding each row's occurrence count as `copies`."""
    normalized_df = _select_with_digest(df, keep)
    return (
        normalized_df.groupBy(*map(quoted, normalized_df.columns))
        .agg(F.count("*").alias("copies"))
        .drop(*DIGEST_COLUMNS)
    )


def flatten_date_cell(df: DataFrame) -> DataFrame:
    """Flatten the `transaction_date` struct into `date_num`, `date_text` and `date_ts`, preserving column order."""
    fields = [f"transaction_date.{name} AS date_{name}" for name in DATE_CELL.names]
    columns = [quoted(name) for name in df.columns]
    date_index = df.columns.index("transaction_date")
    return df.selectExpr(*columns[:date_index], *fields, *columns[date_index + 1 :])
