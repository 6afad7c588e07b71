"""Tests for suffix arrays and exact substring deduplication, checked against brute-force implementations."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import repeats
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.repeats.sharding import Sharding
from tillbook.llm.repeats.suffixes import permuted_lcp_array, suffix_array
from tillbook.llm.winnowing import winnow


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    results = []
    for doc_id, rank, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            removed_mask[start : start + window] |= (
                min_rank_by_window[data[start : start + window]] < rank
            )
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(data), retained_bytes, [(run[0], run[-1] + 1) for run in runs])
        )
    return sort_rows(results)


def run_remove_repeats(docs, **options) -> list[tuple]:
    rows = remove_repeats(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.removed)))
        for row in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abaabaab" * 3]), max_size=30
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(commonprefix([text[prev:], text[curr:]]))
        for prev, curr in zip([len(text), *expected], expected)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_window_fingerprints_are_position_independent():
    text = random_text(9000, 1).encode()
    data = np.frombuffer(text + b"shifted" + text, np.uint8)
    starts, ends, fingerprints = winnow(
        data, np.array([0, len(text), len(text) + 7, len(data)]), 24, 50
    )
    first, second = np.repeat(fingerprints, ends - starts).reshape(2, len(text) - 49)
    assert (first == second).all() and len(starts) < len(data) / 10


def test_minimum_match_length_is_50_bytes(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [
        (1, letters),
        (2, f"<{letters[:49]}>"),
        (3, f"<{letters[100:150]}>"),
        (4, letters[:50] + letters[150:]),
    ]
    actual = run_remove_repeats(documents(spark, rows))
    assert [(row[0], row[3]) for row in actual] == [
        (1, []),
        (2, []),
        (3, [(1, 51)]),
        (4, [(0, 100)]),
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, EDGE_CASE_ROWS[3][1][-5000:] + " and more"),
        (21, "=" * 9000),
        (22, "=" * 60),
        (23, "ab" * 3000),
    ]
    assert run_remove_repeats(
        with_clashing_columns(documents(spark, rows))
    ) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize(("window", "crowd"), [(50, 2048), (50, 4), (9, 30), (2, 2048)])
def test_removes_duplicate_passages_for_any_skew_threshold(
    spark, as_if_large, window, crowd
):
    rng = random.Random(window)
    passages = [random_text(20, seed) for seed in range(4)]

    def make_fragment() -> str:
        return rng.choice(passages)[
            rng.randint(0, 60) : rng.randint(70, 140)
        ] + random_text(2, rng.random())

    rows = [
        (
            rng.randint(-999, 999),
            "".join(make_fragment() for _ in range(rng.randint(0, 5))),
        )
        for _ in range(400)
    ]
    assert run_remove_repeats(
        documents(spark, rows), window=window, crowd=crowd
    ) == brute_force_remove_repeats(rows, window)


def test_passage_shared_by_all_documents_is_spread_across_groups(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"{random_text(9, doc_id)} {random_text(30, -1)}")
            for doc_id in range(2000)
        ],
    )
    blocks_df = docs.selectExpr("doc_id", "binary(text) AS text", "doc_id % 5 AS block")
    group_sizes_df = (
        Sharding(window=50, buckets=5, crowd=100)
        .passages(blocks_df)
        .groupBy("group")
        .count()
    )
    assert group_sizes_df.groupBy().max("count").first()[0] < 300


def test_heavily_duplicated_row_is_spread_across_blocks(spark, monkeypatch):
    shared_text = random_text(30, -1)
    original_cut_out = repeats._cut_out
    rows = (
        [(7, shared_text)] * 1000
        + [(None, shared_text)] * 500
        + [(3, shared_text[:80]), (9, shared_text[60:]), (None, None)]
    )

    def cut_out_with_size_check(block, spans):
        assert len(block) < 200
        return original_cut_out(block, spans)

    monkeypatch.setattr(repeats, "_cut_out", cut_out_with_size_check)
    assert run_remove_repeats(
        documents(spark, rows), block_bytes=20_000
    ) == brute_force_remove_repeats(rows, 50)


def test_frequent_phrases_do_not_explode_into_one_row_per_window(spark, monkeypatch):
    rng = random.Random(1)
    phrases = [random_text(20, seed)[:40] for seed in range(10)]
    rows = [
        (doc_id, "".join(rng.randbytes(20).hex() + phrase for phrase in phrases))
        for doc_id in range(300)
    ]
    rows += [(-1, rows[5][1][70:300]), (300, rows[9][1])]
    docs = documents(spark, rows)
    mapped_dfs = []
    original_map_in_arrow = type(docs).mapInArrow
    monkeypatch.setattr(
        type(docs),
        "mapInArrow",
        lambda *args: mapped_dfs.append(original_map_in_arrow(*args)) or mapped_dfs[-1],
    )
    assert run_remove_repeats(docs, crowd=50) == brute_force_remove_repeats(rows, 50)
    assert max(df.count() for df in mapped_dfs) < 7 * len(phrases) * len(rows)
