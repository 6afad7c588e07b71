"""Skew-resistant joins return the same rows as their plain equivalents and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tillbook.operators.joins import as_of_join, is_broadcastable, salted_join
from tillbook.operators.shaping import repeat_rows
from tillbook.storage import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


def fullest_partition(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    rng = random.Random(1)
    skewed_df = make_dataframe(
        spark,
        [(rng.choice((7, None, rng.randrange(3000))), n % 5) for n in range(6000)],
        "key long, n long",
    )
    lookup_df = make_dataframe(
        spark,
        [(key, str(key)) for key in (None, 7, 7, *range(0, 3000, 2))],
        "key long, label string",
    )
    assert Counter(
        salted_join(skewed_df, lookup_df, ["key"], how).collect()
    ) == Counter(skewed_df.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    skewed_df = spark.range(64_000, numPartitions=64).select(
        (F.col("id") * 0).alias("key")
    )
    assert (
        fullest_partition(salted_join(skewed_df, spark.range(10).toDF("key"), ["key"]))
        < 32_000
    )


def test_is_broadcastable_uses_session_threshold(spark):
    df = materialize(spark.range(10_000).select(F.xxhash64("id").alias("key")))
    for threshold, expected in {"10KB": False, "1MB": True, "-1": False}.items():
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert is_broadcastable(df) == expected


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_matches_brute_force_search(spark, direction):
    rng = random.Random(2)

    def random_key_and_time() -> tuple:
        return rng.choice((5, 5, 5, 5, None, rng.randrange(12))), rng.choice(
            (40, rng.randrange(100))
        )

    rows = [(*random_key_and_time(), row_id) for row_id in range(1500)]
    events = [(*random_key_and_time(), serial) for serial in range(25)] * 2
    joined_df = as_of_join(
        make_dataframe(spark, rows, "key long, at long, id long"),
        make_dataframe(spark, events, "key long, since long, serial long"),
        ["key"],
        "at",
        ["since", "serial"],
        direction,
    )

    def find_nearest_event(key, time):
        candidates = [
            event[1:] for event in events if key is not None and event[0] == key
        ]
        if direction == "backward":
            return max(
                (event for event in candidates if event[0] <= time), default=None
            )
        return min((event for event in candidates if event[0] >= time), default=None)

    actual = sorted(
        (row.id, row.event and tuple(row.event)) for row in joined_df.collect()
    )
    assert actual == [
        (row_id, find_nearest_event(key, time)) for key, time, row_id in rows
    ]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = make_dataframe(
        spark,
        [("many", 8001), ("one", 1), ("none", 0), ("unknown", None)],
        "name string, times long",
    )
    repeated_df = repeat_rows(df, "times", chunk=100)
    expected = [("many", i) for i in range(1, 8002)] + [("one", 1)]
    assert sorted((row.name, row.repeat) for row in repeated_df.collect()) == expected
    assert fullest_partition(repeated_df) <= 1200
