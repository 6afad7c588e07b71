"""Tests for customer identity resolution through shared email and phone tokens."""

import random

import pytest

from tests.builders import make_dataframe
from tillbook import storage
from tillbook.operators.components import connected_components
from tillbook.operators.identities import resolve_customer_identities

EMPTY_TEXT_TOKEN = "e3b0c44298fc1c149afb"


@pytest.mark.parametrize("links_per_task", [100, 100_000])
def test_chain_and_star_components_resolve_to_min_id_with_one_staging_directory(
    spark, as_if_large, links_per_task
):
    ids = random.Random(1).sample(range(-5000, 5000), 1500)
    chain = ids[:400]
    star = ids[400:1300]
    pairs = list(zip(ids[1300::2], ids[1301::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star if node != max(star)),
        *pairs,
    ]
    edges_df = make_dataframe(
        spark, [sorted(edge, reverse=True) for edge in edges], "high long, low long"
    ).repartition(8)
    expected = [
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
        if node != min(component)
    ]
    staging_glob = storage.join_path(
        storage.literal_path(storage.get_shared_folder(spark)), "tillbook", "stage-*"
    )
    initial_dir_count = len(storage.matching_paths(spark, staging_glob))
    assert sorted(connected_components(edges_df, links_per_task).collect()) == sorted(
        expected
    )
    assert len(storage.matching_paths(spark, staging_glob)) == initial_dir_count + 1


def test_links_customers_only_on_non_empty_tokens_of_same_type(spark):
    rows = [
        *[(1, "a", None), (2, "a", "b"), (3, None, "b"), (3, None, "b")],
        *[
            (4, "b", "a"),
            (5, None, None),
            (6, EMPTY_TEXT_TOKEN, "c"),
            (7, EMPTY_TEXT_TOKEN, None),
            (None, "a", "c"),
        ],
    ]
    actual = resolve_customer_identities(
        make_dataframe(
            spark, rows, "customer_id long, email_masked string, phone_masked string"
        )
    ).collect()
    assert sorted(actual) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
