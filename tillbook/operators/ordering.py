"""Sorting, row numbers and running totals over a global order.

An unpartitioned window runs in a single task, which is fine for a report with one row per month or
category (`with_position`). Tables that grow with the data, such as customers and products, are
range-partitioned instead, so only one summary row per partition is shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.storage import materialize

RANGE_ID_COLUMN = "_slice"
SEQUENCE_COLUMN = "_sequence"


def descending_order(measure: str, key: str) -> list[Column]:
    """Return the sort order for a ranked report: `measure` descending, with ties broken by `key`."""
    return [F.desc(measure), F.asc(key)]


def sort_by_measure(report: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort a report of any size by `measure` descending, breaking ties by `key`."""
    return report.orderBy(*descending_order(measure, key))


def sort_single_partition(report: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a small report in one partition, avoiding the sampling pass and shuffle of `orderBy`."""
    return report.coalesce(1).sortWithinPartitions(*order)


def sort_by_period(report: DataFrame) -> DataFrame:
    """Sort a report with one row per month chronologically."""
    return sort_single_partition(report, "year", "month")


def with_position(
    report: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number within each `by` group. Intended for small groups."""
    return report.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
    )


def top_k_per_group(
    rows: DataFrame, k: int, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each `by` group with their `position`. Groups may be of any size.

    Spark keeps only `k` rows per group in each task before the shuffle.
    """
    if not by:
        return with_position(rows.orderBy(*order).limit(k), order)
    position = F.col("position")
    ranked = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(position <= k).withColumn("position", position.cast("long"))


def range_partition(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Split rows into balanced, sorted range partitions by `order`.

    `RANGE_ID_COLUMN` identifies the partition and `SEQUENCE_COLUMN` orders the rows within it.
    Range bounds are sampled, so the result is materialized to ensure every consumer sees the same partitions.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {
                RANGE_ID_COLUMN: F.spark_partition_id(),
                SEQUENCE_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def _sum_of_preceding_ranges(value: str, by: Sequence[str] = ()) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def with_row_number(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "position",
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in `order` to a table of any size, and optionally the row count as `count_as`.

    `by` restarts the numbering per group. It requires a small, fixed set of non-null group keys,
    but each group may be very large.
    """
    partitioned = range_partition(rows, [*by, *order])
    partition_stats = partitioned.groupBy(*by, RANGE_ID_COLUMN).agg(
        F.count("*").alias("_rows"), F.min(SEQUENCE_COLUMN).alias("_first")
    )
    offsets = partition_stats.withColumn(
        "_shift", _sum_of_preceding_ranges("_rows", by) - F.col("_first") + 1
    )
    if count_as:
        offsets = offsets.withColumn(
            count_as, F.sum("_rows").over(Window.partitionBy(*by))
        )
    joined = partitioned.join(
        F.broadcast(offsets.drop("_rows", "_first")), [*by, RANGE_ID_COLUMN]
    )
    return joined.withColumn(name, F.col(SEQUENCE_COLUMN) + F.col("_shift")).drop(
        RANGE_ID_COLUMN, SEQUENCE_COLUMN, "_shift"
    )


def with_ordinal_rank(
    rows: DataFrame, value: str, tie_breaker: str, name: str = "rank"
) -> DataFrame:
    """Rank rows 1 to n by ascending `value`, then `tie_breaker`, with no ties or gaps."""
    return with_row_number(rows, [value, tie_breaker], name)


def with_running_totals(
    rows: DataFrame, order: Sequence[ColumnOrName], **values: Column
) -> DataFrame:
    """Add the cumulative sum of each expression in `values` under its given name. Values must be non-null.

    The grand total is added as `<name>_total`.
    """
    partitioned = range_partition(rows.withColumns(values), order)
    subtotals = partitioned.groupBy(RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = subtotals.select(
        RANGE_ID_COLUMN,
        F.struct(
            *(_sum_of_preceding_ranges(name).alias(name) for name in values)
        ).alias("_carried"),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_total")
            for name in values
        ),
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(SEQUENCE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in values}
        )
        .join(F.broadcast(offsets), RANGE_ID_COLUMN)
        .withColumns({name: F.col(name) + F.col("_carried")[name] for name in values})
        .drop(RANGE_ID_COLUMN, SEQUENCE_COLUMN, "_carried")
    )
