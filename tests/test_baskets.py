"""Test frequent product pairs against a brute-force count of every pair in every basket."""

import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tillbook.operators.baskets import find_frequent_pairs

SALES_SCHEMA = "customer_id long, product_id long, transaction_date timestamp_ntz"


def baskets_to_sales(baskets) -> list[tuple]:
    return [
        (customer_id, product, datetime(2024, 5, 6, product % 24))
        for customer_id, basket in enumerate(baskets)
        for product in basket
    ]


@pytest.mark.parametrize("threshold", [2, 8])
def test_pair_counts_match_brute_force_for_small_and_large_baskets(
    spark, as_if_large, threshold
):
    rng = random.Random(threshold)
    sizes = [rng.randint(1, 4) for _ in range(370)] + [
        rng.randint(8, 40) for _ in range(30)
    ]
    baskets = [
        set(rng.choices(range(90), [1 / (rank + 2) for rank in range(90)], k=size))
        for size in sizes
    ]
    rows = baskets_to_sales(baskets) * 2 + [
        (None, 1, datetime(2024, 5, 6)),
        (1, None, datetime(2024, 5, 7)),
        (1, 2, None),
    ]
    sales_df = make_dataframe(spark, rows, SALES_SCHEMA)
    actual = find_frequent_pairs(
        sales_df, min_share=Fraction(threshold, 400), small=4, tile_side=8
    ).collect()

    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert sorted(actual) == sorted(
        (
            a,
            b,
            count,
            count / product_counts[a],
            count / product_counts[a] * len(baskets) / product_counts[b],
        )
        for (a, b), count in pair_counts.items()
        if count >= threshold
    )


def test_huge_basket_is_not_exploded_into_pairs(spark):
    """Every product is frequent, and the huge basket alone would produce five billion pairs."""
    products_df = spark.range(100_000).select(F.col("id").alias("product_id"))
    small_baskets_df = products_df.withColumn(
        "customer_id", F.floor(F.col("product_id") / 2)
    )
    sales_df = small_baskets_df.union(products_df.withColumn("customer_id", F.lit(-1)))
    pairs_df = find_frequent_pairs(
        sales_df.withColumn("transaction_date", F.expr("DATE '2024-05-06'")),
        min_share=Fraction(0),
    )
    assert pairs_df.groupBy(
        F.col("product_b") - F.col("product_a"), "baskets"
    ).count().collect() == [(1, 2, 50_000)]
