"""Datasets that are fully overwritten on each run. Each is a directory `<root>/<name>` written by the executors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillbook.storage import join_path, literal_path

SUCCESS_MARKER = "_SUCCESS"
_CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"

# Hex-encoded pseudonyms make up much of a fact row, and Snappy cannot compress them.
PARQUET_CODEC = "zstd"

# Use RFC 4180 quoting instead of Spark's backslash escaping, and preserve whitespace.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def writer_for(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer that creates `SUCCESS_MARKER` regardless of the session configuration.

    Rows are rebalanced by the partition columns to avoid small files; Spark splits oversized partitions.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return rebalanced_df.write.options(**options).partitionBy(*partition_by)


def write_parquet(
    rows: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet dataset and read it back."""
    path = join_path(root, name)
    writer_for(rows, partition_by).mode("overwrite").parquet(
        path, compression=PARQUET_CODEC
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(literal_path(path))
        .to(rows.schema.toNullable())
    )


def read_csv(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    header: bool = True,
    by_position: bool = False,
) -> DataFrame:
    """Read a `write_csv` dataset. Malformed values fail the job, as does a header mismatch unless `by_position`."""
    options = {
        "multiLine": True,
        "enforceSchema": by_position,
        "mode": "FAILFAST",
        "header": header,
    }
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, **options)
        .csv(literal_path(join_path(root, name)))
    )


@contextmanager
def _case_sensitive_if_needed(
    spark: SparkSession, names: Sequence[str]
) -> Iterator[None]:
    """Temporarily enable case sensitivity if any column names differ only by case, so Spark can write them."""
    if len({name.lower() for name in names}) == len(names):
        yield
        return
    previous_value = spark.conf.get(_CASE_SENSITIVE_CONF)
    spark.conf.set(_CASE_SENSITIVE_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_CASE_SENSITIVE_CONF, previous_value)


def write_csv(
    rows: DataFrame, root: str, name: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a CSV dataset and read it back. Nulls and empty strings are both written as empty fields.

    Every file has a header row, taken from `headers` or else the column names. If `rows` is sorted, reading the
    part files in name order preserves the sort order.
    """
    timestamp_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    # Casting to string prints fractional seconds only when they are nonzero, which no timestamp pattern can do.
    formatted_df = rows.withColumns(
        {column: F.col(column).cast("string") for column in timestamp_columns}
    )
    with _case_sensitive_if_needed(rows.sparkSession, headers):
        writer = writer_for(
            formatted_df.toDF(*headers) if headers else formatted_df
        ).mode("overwrite")
        writer.options(**CSV_DIALECT).csv(
            join_path(root, name), header=True, emptyValue=""
        )
    return read_csv(
        rows.sparkSession, root, name, rows.schema, by_position=bool(headers)
    )
