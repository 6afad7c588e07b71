"""Test SimHash near-duplicate grouping against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import simhash


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def make_clustered_fingerprints() -> list[int]:
    rng = random.Random(1)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(4))]
    flippable_bits = [0, 63, *rng.sample(range(64), 12)]
    flip_masks = (
        sum({1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4))})
        for _ in range(900)
    )
    return list({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})


def brute_force_hamming_pairs(fingerprints: list[int], max_distance: int) -> set[tuple]:
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    return {
        (high, low)
        for high, low in pairs
        if ((high ^ low) % 2**64).bit_count() <= max_distance
    }


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_self_join_finds_each_pair_within_distance_once(distance):
    fingerprints = make_clustered_fingerprints()
    batches = simhash.trie_self_join(
        np.zeros(len(fingerprints), int), np.array(fingerprints), distance
    )
    actual_pairs = [
        (max(pair), min(pair)) for batch in batches for pair in batch.T.tolist()
    ]
    assert sorted(actual_pairs) == sorted(
        brute_force_hamming_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("largest", [simhash.LARGEST_SUBTRIE, 30])
def test_finds_all_pairs_regardless_of_subtrie_size(spark, largest):
    fingerprints = make_clustered_fingerprints()
    df = documents(spark, [(value,) for value in fingerprints], "fingerprint long")
    assert set(
        simhash.find_hamming_pairs(df, 2, largest).collect()
    ) == brute_force_hamming_pairs(fingerprints, 2)


def test_groups_near_duplicates_transitively(spark, as_if_large):
    words, rows = random_text(400, 1).split(), []
    for doc_id in random.Random(2).sample(range(1000), 60):
        words[doc_id % 400] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = {value: {value} for value in fingerprints.values()}
    for left, right in brute_force_hamming_pairs(list(groups), 2):
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    expected = [
        (
            doc_id,
            value,
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert 1 < len({row[2] for row in expected}) < 40
    assert sorted(
        simhash.near_duplicate_groups(documents(spark, rows)).collect()
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "Two WORDS"),
        (21, " two\n words"),
        (22, "É"),
        (23, "é"),
    ]
    components = [1, 1, 1, 4, 5, 5, 7, 7, 8, 8, 5, None, -(2**63), 20, 20, 22, 23]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = [
        (doc_id, reference_simhash(text), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert sort_rows(simhash.near_duplicate_groups(docs_df).collect()) == sort_rows(
        expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {
        row for row, component in zip(rows, components) if row[0] == component
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        representatives
    )
