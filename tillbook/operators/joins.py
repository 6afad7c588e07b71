"""Joins that handle skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.operators.ordering import (
    SEQUENCE_COLUMN,
    RANGE_ID_COLUMN,
    range_partition,
)
from tillbook.operators.shaping import get_shuffle_partitions, union_by_name
from tillbook.storage import estimate_size_bytes

# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def is_broadcastable(table: DataFrame) -> bool:
    """Whether `estimated_bytes` puts a table within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle join with salting to distribute the hot keys of `rows` across tasks.

    Each hot key gets salt buckets in proportion to its row count. Only hot-key rows of `table` are replicated.
    `how` is inner, left, left_semi or left_anti. `rows` is evaluated twice.
    """
    keys = list(keys)
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(
        F.count("*").alias("_rows")
    )
    hot_keys = key_counts.orderBy(F.desc("_rows"), "_key").limit(MAX_HOT_KEYS)
    row_fraction = F.col("_rows") / F.sum("_rows").over(Window.partitionBy())
    salt_counts = F.broadcast(
        hot_keys.select(
            "_key",
            F.ceil(row_fraction * 4 * get_shuffle_partitions(rows)).alias("_splits"),
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", F.xxhash64(*keys))
            .join(salt_counts, "_key", "left")
            .fillna(1, ["_splits"])
        )

    # Hashing the partition ID also distributes identical rows and, unlike a random salt, is stable across task retries.
    salted = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "_splits")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))
    )
    joined = salted.drop("_key", "_splits").join(
        replicated.drop("_key", "_splits"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using a broadcast join if it fits, else a salted join."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def with_broadcast_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Column,
    by: Sequence[str] = (),
    over: DataFrame | None = None,
) -> DataFrame:
    """Add an aggregate of `rows`, or of `over` if given, to every row without shuffling `rows`.

    `by` computes the aggregate per group and requires a small, fixed set of non-null group keys.
    """
    aggregated = (
        (rows if over is None else over).groupBy(*by).agg(aggregate.alias(name))
    )
    if by:
        return rows.join(F.broadcast(aggregated), list(by), "left")
    return rows.withColumn(name, aggregated.scalar())


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_order: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each row to its key's latest event at or before `row_time`, or the earliest at or after if forward.

    `event_order` is the event time column followed by any tie-breakers. The match is added as `event`,
    a struct of the event's non-key columns, or null if there is none. Null keys never match.

    Rows and events are unioned and range-partitioned by key and time, which avoids a many-to-many join
    and distributes hot keys across tasks. The last event of each partition's last key is carried over
    to the next partition.
    """
    sort_fn, nearest_agg = {"backward": (F.asc, F.max), "forward": (F.desc, F.min)}[
        direction
    ]
    event_columns = [
        *event_order,
        *(name for name in events.columns if name not in (*keys, *event_order)),
    ]
    join_key = F.struct(*keys).alias("_key")
    timeline = union_by_name(
        [
            rows.select(
                join_key,
                F.col(row_time).alias("_time"),
                F.struct(*rows.columns).alias("_row"),
            ),
            events.filter(all_not_null(keys)).select(
                join_key,
                F.col(event_order[0]).alias("_time"),
                F.struct(*event_columns).alias("event"),
            ),
        ]
    )
    # Events sort before rows with the same timestamp; the hash lets a skewed timestamp span partitions too.
    partitioned = range_partition(
        timeline,
        ["_key", sort_fn("_time"), F.isnull("event"), F.xxhash64("_row", "event")],
    )

    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN, "_key")
        .orderBy(SEQUENCE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_matches = partitioned.withColumn(
        "event", nearest_agg("event").over(running_window)
    ).filter(F.isnotnull("_row"))

    boundary_keys = partitioned.groupBy(RANGE_ID_COLUMN).agg(
        F.max("_key").alias("_key")
    )
    boundary_keys = boundary_keys.withColumn(
        "_next", F.lead(RANGE_ID_COLUMN).over(Window.orderBy(RANGE_ID_COLUMN))
    )
    carryover_events = (
        partitioned.join(F.broadcast(boundary_keys), [RANGE_ID_COLUMN, "_key"])
        .groupBy(RANGE_ID_COLUMN, "_key", "_next")
        .agg(nearest_agg("event").alias("event"))
        .withColumn(
            "_handed",
            nearest_agg("event").over(
                Window.partitionBy("_key").orderBy(RANGE_ID_COLUMN)
            ),
        )
        .select(F.col("_next").alias(RANGE_ID_COLUMN), "_key", "_handed")
    )
    pick_nearest = F.greatest if direction == "backward" else F.least
    matched = local_matches.join(
        F.broadcast(carryover_events), [RANGE_ID_COLUMN, "_key"], "left"
    )
    return matched.select("_row.*", pick_nearest("event", "_handed").alias("event"))
