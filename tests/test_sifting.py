"""Test that bitmap prefiltering keeps most rows out of the deduplication shuffle without changing the result."""

import pytest

from tests.builders import NAN, RAW_SCHEMA, make_dataframe, sale
from tillbook.operators import sifting
from tillbook.operators.feeds import drop_exact_duplicates
from tillbook.streaming.ledger import SalesLedger

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("words", [1, sifting.BITMAP_WORDS])
def test_deduplication_is_unaffected_by_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sifting, "BITMAP_WORDS", words)
    edge_cases = [
        (None, None),
        (None, NAN),
        (-1, 0.0),
        (-1, -0.0),
        (-2, -0.0),
        (-3, NAN),
        (0, None),
        (None, 0.0),
    ]
    df = make_dataframe(
        spark,
        [(i % 200, 1.0) for i in range(230)] + edge_cases,
        "key long, price double",
    )
    baseline, prefiltered = (
        sorted(map(repr, drop_exact_duplicates(df, sift=use_prefilter).collect()))
        for use_prefilter in (False, True)
    )
    assert prefiltered == baseline and len(prefiltered) == 206


def test_large_merge_compares_only_candidate_duplicates(
    spark, tmp_path, compared_feed_rows
):
    ledger = SalesLedger(spark, str(tmp_path))
    for transaction_ids in ([*range(200), 7, 7], [*range(150, 300), 299]):
        ledger.merge(
            make_dataframe(spark, map(sale, transaction_ids), RAW_SCHEMA), None
        )
    assert compared_feed_rows == [3, 2]
    assert sorted(row.transaction_id for row in ledger.read().collect()) == list(
        range(300)
    )
