"""Tests for weighted source mixing."""

import random
from collections import Counter
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)
from tillbook.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tillbook.operators import ordering

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(round_robin_weights([5, 2, 1]))


def get_mix_targets(spark, source_sizes: dict, config: MixConfig) -> dict:
    docs = documents(
        spark,
        [(0, "w " * size, source) for source, size in source_sizes.items()],
        SOURCED_DOCUMENT_SCHEMA,
    )
    return dict(plan_mix(docs, config).select("source", "target").collect())


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # The weights are 5, 2, 1, 5, 2. Source "a" only exceeds its cap after the other sources' excess is redistributed.
    targets = get_mix_targets(
        spark, {"Z": 10, "a": 60, "b": 600, "é": 0, None: 330}, RECIPE
    )
    assert targets == pytest.approx(
        {"Z": 30, "a": 180, "b": 790 / 3, "é": 0, None: 1580 / 3}
    )


def test_named_weights_cap_targets_when_share_is_unreachable(spark):
    config = MixConfig(named_weights({"a": 1, None: 3}), share=10, max_copies=2)
    assert get_mix_targets(spark, {"a": 5, None: 7, "unlisted": 9}, config) == {
        "a": 10,
        None: 14,
        "unlisted": 0,
    }


def test_each_source_is_within_one_document_of_target_for_any_partitioning(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(0, 40), rng.choice("aaaaaaabcddeef"))
        for doc_id in range(3000)
    ]
    plan = plan_mix(documents(spark, rows, SOURCED_DOCUMENT_SCHEMA), RECIPE).collect()
    for source in "abcdef":
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert (
            {row.copies for row in source_rows}
            <= {floor(sampling_rate), ceil(sampling_rate)}
            <= {0, 1, 2, 3}
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            < 40
        )
    assert sort_rows(
        plan_mix(
            documents(spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA).repartition(7), RECIPE
        ).collect()
    ) == sort_rows(plan)


def test_edge_case_row_counts_match_mix_plan(spark):
    rows = [
        (*row, [None, "a", "b"][i // 2 % 3]) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    docs = with_clashing_columns(documents(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    plan = plan_mix(docs, RECIPE).collect()
    mixed_df = mix_sources(docs, RECIPE)
    assert len(plan) == len(rows) and mixed_df.dtypes == docs.dtypes
    mixed_rows = mixed_df.select("doc_id", "text", "source").collect()
    assert set(mixed_rows) <= set(rows)
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_copies_of_heavily_duplicated_row_are_spread_across_tasks(spark, as_if_large):
    rows = [(None, "the same words", "a")] * 2000 + [
        (doc_id, f"text {doc_id}", "a") for doc_id in range(100)
    ]
    docs = with_clashing_columns(documents(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    mixed_df = mix_sources(docs, RECIPE, chunk=50)
    assert mixed_df.dtypes == docs.dtypes
    mixed_rows = mixed_df.select(
        "doc_id", "text", "source", F.spark_partition_id().alias("task")
    ).collect()
    assert sort_rows(row[:3] for row in mixed_rows) == sort_rows(rows)
    assert max(Counter(row.task for row in mixed_rows).values()) < len(rows) / 4


def test_heavily_duplicated_row_is_spread_across_range_partitions(
    spark, as_if_large, monkeypatch
):
    materialized_dfs = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    rows = [(1, "the same words", "a")] * 2000 + [(2, "w " * 4000, "b")]
    plan = plan_mix(
        documents(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        MixConfig(named_weights({"a": 3, "b": 1})),
    ).collect()
    assert Counter(row.copies for row in plan if row.source == "a") == {1: 1500, 2: 500}
    assert (
        materialized_dfs[0]
        .groupBy(ordering.RANGE_ID_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(rows) / 4
    )
