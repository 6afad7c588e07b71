"""Aggregation and reshaping helpers shared by the reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.columns import all_not_null, alias_columns
from tillbook.storage import estimate_size_bytes

# Spark's default input split size per scan task.
SCAN_TASK_BYTES = 128 * 2**20

# Maximum number of rows that `repeat_rows` generates from a single chunk.
REPEAT_CHUNK_SIZE = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small stored table by `keys` across all cores before an expensive per-row step.

    A large table already has enough partitions to use every core and is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if estimate_size_bytes(rows) < cores * SCAN_TASK_BYTES
        else rows
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Aggregate by `keys`, excluding rows in which any key is null.

    The null check is deliberately an aggregate. A plain filter would be pushed down to the scan along
    with the key's entire cleaning expression, which would then be evaluated twice per row.
    """
    grouped = rows.groupBy(*keys).agg(
        *alias_columns(measures), F.bool_and(all_not_null(keys)).alias("_keyed")
    )
    return grouped.filter("_keyed").drop("_keyed")


def aggregate_grouping_sets(
    rows: DataFrame, groupings: Mapping[str, Sequence[str]], /, **measures: Column
) -> DataFrame:
    """Aggregate by several named grouping sets in one pass.

    The `grouping` column names each row's grouping set, and `keyed` is false if any of that set's
    keys is null. Keys outside the grouping set are null.
    """
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    grouped = rows.groupingSets(
        [list(grouping) for grouping in groupings.values()], *keys
    ).agg(F.grouping_id().alias("_grouping"), *alias_columns(measures))
    name_cases, not_null_cases = [], []
    for name, grouping in groupings.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )
        in_grouping = F.col("_grouping") == grouping_id
        name_cases.append(F.when(in_grouping, name))
        not_null_cases.append(
            F.when(in_grouping, all_not_null(grouping) if grouping else F.lit(True))
        )
    return grouped.withColumns(
        {"grouping": F.coalesce(*name_cases), "keyed": F.coalesce(*not_null_cases)}
    ).drop("_grouping")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `order`. Nulls are not filled from earlier rows."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def repeat_rows(
    rows: DataFrame, times: str, name: str = "repeat", chunk: int = REPEAT_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row by the count in its `times` column, numbering the copies from 1 in column `name`.

    The work is split into chunks and repartitioned first, so a row with a large count does not skew one task.
    """
    chunk_starts = F.sequence(F.lit(1).cast("long"), F.col(times), F.lit(chunk))
    chunks = rows.filter(F.col(times) > 0).withColumn("_start", F.explode(chunk_starts))
    repartitioned = chunks.repartition(get_shuffle_partitions(rows))
    repeat_numbers = F.sequence(
        "_start", F.least(F.col(times), F.col("_start") + (chunk - 1))
    )
    return repartitioned.withColumn(name, F.explode(repeat_numbers)).drop("_start")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def labels(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame of fixed labels, for reports that must list labels with no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that `aggregate_grouping_sets` returns a grand total even for empty input."""
    return union_by_name([rows, rows.sparkSession.range(1, numPartitions=1).select()])


def apply_report_headers(report: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the columns in `headers`, in order, and rename them to their display headers."""
    return report.select(*headers).toDF(*headers.values())


def cast_money_to_double(report: DataFrame) -> DataFrame:
    """Cast decimal columns to double for presentation. Apply only after all arithmetic and comparisons."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        report.withColumns(
            {name: F.col(name).cast("double") for name in decimal_columns}
        )
        if decimal_columns
        else report
    )
