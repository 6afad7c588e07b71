"""Test global ranks, running totals and quantile scores across many range partitions against plain Python."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tillbook.operators import ordering, scoring

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_rows_with_ties(count: int) -> list[tuple[int, int]]:
    """Return shuffled `(id, value)` rows, about half of which share one value."""
    rng = random.Random(count)
    return [
        (key, rng.choice((1, rng.randint(-50, 50))))
        for key in rng.sample(range(-count, count), count)
    ]


def test_ranks_and_running_totals_follow_global_order(spark):
    rows = make_rows_with_ties(2000)
    ranked_df = ordering.with_ordinal_rank(
        make_dataframe(spark, rows, "id long, value long"), "value", "id"
    )
    actual = (
        ordering.with_running_totals(ranked_df, ["value", "id"], so_far=F.col("value"))
        .orderBy("rank")
        .collect()
    )
    sorted_rows = sorted(rows, key=lambda row: row[::-1])
    running_totals = list(accumulate(value for _, value in sorted_rows))
    assert [tuple(row) for row in actual] == [
        (*row, n + 1, running_totals[n], running_totals[-1])
        for n, row in enumerate(sorted_rows)
    ]


def test_skewed_value_is_spread_across_range_partitions(spark):
    partitioned_df = ordering.range_partition(
        make_dataframe(spark, make_rows_with_ties(4000), "id long, value long"),
        ["value", "id"],
    )
    assert (
        max(
            row["count"]
            for row in partitioned_df.groupBy(ordering.RANGE_ID_COLUMN)
            .count()
            .collect()
        )
        < 1000
    )


def test_rank_scores_are_rank_quartiles_for_every_group_size(spark):
    sizes = [*range(2, 14), 150, 403]
    df = make_dataframe(
        spark,
        [(n, *row) for n in (1, *sizes) for row in make_rows_with_ties(n)],
        "size long, id long, value long",
    )
    scored_pdf = scoring.with_rank_quantile_scores(
        df, {"score": "value"}, "id", by=["size"]
    ).toPandas()
    scores = scored_pdf.sort_values(["value", "id"]).groupby("size")["score"].agg(list)
    assert (scores[1], scores[6], scores[7]) == (
        [1],
        [1, 1, 2, 3, 4, 4],
        [1, 1, 2, 2, 3, 4, 4],
    )
    for size in sizes:
        assert scores[size] == [
            index + 1 for index in pd.qcut(range(size), 4, labels=False)
        ]


@pytest.mark.parametrize(
    ("values", "scores"),
    [
        ([1, 2, 4, 8, 16, 32], [4, 4, 3, 2, 1, 1]),
        ([1, 1, 1, 1, 9], [4, 4, 4, 4, 1]),
        ([None, 5], [None, 4]),
    ],
)
def test_quantile_scores_use_right_closed_bins(spark, values, scores):
    scored_df = scoring.with_quantile_score(
        make_dataframe(spark, zip(values), "value long"), "value"
    )
    assert [row.score for row in scored_df.orderBy("value").collect()] == scores


def test_top_k_returns_no_extra_rows_on_ties(spark):
    df = make_dataframe(
        spark,
        [(group, name, 5) for group in "xy" for name in "cab"],
        "shop string, name string, sold int",
    )
    top_df = ordering.top_k_per_group(
        df, 2, ordering.descending_order("sold", "name"), by=["shop"]
    )
    assert sorted(
        f"{row.shop}{row.position}{row.name}" for row in top_df.collect()
    ) == ["x1a", "x2b", "y1a", "y2b"]
