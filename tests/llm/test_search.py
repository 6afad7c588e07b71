"""Test exact top-k inner product search against a brute-force reference."""

import random

import pytest

from tests.llm.corpora import documents, with_clashing_columns
from tillbook.llm import search
from tillbook.llm.search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        other_candidates = [
            candidate for candidate in candidates if candidate[0] != query_id
        ]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("bands", "largest"), [(1, 3), (2, 200), (3, 2), (9, 2**27)])
def test_matches_brute_force_with_ties_negative_scores_and_duplicate_vectors(
    spark, bands, largest
):
    rng = random.Random(bands)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(150)]
    rows = [(vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(150)] + [
        (150, [0] * 7)
    ]
    queries_df = documents(spark, rows[::5], VECTOR_SCHEMA)
    candidates_df = documents(spark, rows, VECTOR_SCHEMA)
    assert sorted(
        top_inner_products(queries_df, candidates_df, 5, bands, (12, 40)).collect()
    ) == brute_force_top_k(rows[::5], rows, 5)


def test_finds_best_match_that_ranks_first_in_no_single_dimension(spark):
    single_axis_rows = [
        (vec_id, [100, -50][:: 1 if vec_id % 2 else -1]) for vec_id in range(2, 300)
    ]
    queries_df = documents(spark, [(0, [1, 1])], VECTOR_SCHEMA)
    candidates_df = documents(
        spark, [*single_axis_rows, (999, [40, 40])], VECTOR_SCHEMA
    )
    assert top_inner_products(queries_df, candidates_df, 1).collect() == [
        (0, 1, 999, 80)
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-5]), (3, []), (4, [1, 1, 1]), (4, [1, 1, 1])]
    df = with_clashing_columns(
        documents(
            spark,
            [*valid_rows, (5, None), (6, [1, None, 1]), (None, [9, 9, 9])],
            VECTOR_SCHEMA,
        )
    )
    assert sorted(top_inner_products(df, df, 5).collect()) == brute_force_top_k(
        valid_rows[:-1], valid_rows, 5
    )
    assert top_inner_products(df, df.limit(0), 5).isEmpty()


def test_heavily_duplicated_candidate_is_spread_across_tiles(spark, monkeypatch):
    queries = [(vec_id, [vec_id - 5, 3]) for vec_id in range(10)]
    original_matrix = search._matrix
    candidates = queries + [(77, [2, 3])] * 1500

    def build_size_checked_matrix(vectors, width):
        assert len(vectors) < 200
        return original_matrix(vectors, width)

    monkeypatch.setattr(search, "_matrix", build_size_checked_matrix)
    queries_df = documents(spark, queries, VECTOR_SCHEMA)
    candidates_df = documents(spark, candidates, VECTOR_SCHEMA)
    assert sorted(
        top_inner_products(queries_df, candidates_df, 5, 2, (20, 100)).collect()
    ) == brute_force_top_k(queries, candidates, 5)


def test_raises_when_scores_could_overflow(spark):
    df = documents(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(OverflowError):
        top_inner_products(df, df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        (1, [0.999, -0.001, 0.5]),
        (2, [float("nan")]),
        (3, [float("-inf")]),
        (4, [1.0, None]),
        (5, None),
    ]
    quantized_df = documents(spark, rows, "vec_id long, embedding array<float>").select(
        "vec_id", quantize("embedding", 256)
    )
    assert dict(quantized_df.collect()) == {
        1: [255, -1, 128],
        2: None,
        3: None,
        4: None,
        5: None,
    }
