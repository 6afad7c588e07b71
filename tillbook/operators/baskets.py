"""Market basket analysis. A basket is the set of products that one customer bought on one day.

Counts are exact, but only small baskets are exploded into pairs:

* A pair is no more frequent than either product, so products below the support threshold are pruned first.
* Some products reach the threshold through large baskets alone, such as those of the walk-in account.
  Pairs of these products are counted in large baskets by matrix multiplication.
* Any other frequent pair must also occur in a small basket. It is found there, and its large baskets
  are then looked up if they could bring it up to the threshold.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, salted_join
from tillbook.operators.shaping import aggregate_by, repartition_if_small, union_by_name
from tillbook.storage import materialize_next_stage, materialize

BASKET_KEYS = ("customer_id", "day")
PAIR_KEYS = ("product_a", "product_b")

MAX_SMALL_BASKET_SIZE = 64
# Each matrix multiplication covers about this many baskets, and two blocks of about this many products.
TILE_SIZE = 1024


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEYS).agg(F.count("*").alias("baskets"))


def _count_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    pairs = baskets.withColumn("product_a", F.explode("products")).withColumn(
        "product_b", F.explode("products")
    )
    return _aggregate_pairs(pairs.where("product_a < product_b"))


def _count_pairs_by_tile(
    items: DataFrame, num_product_blocks: int, num_basket_blocks: int
) -> DataFrame:
    """Compute partial basket counts per pair from tiles of the basket-by-product matrix; the caller sums them."""

    def count_tile_pairs(tile_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        basket_idx = pdf.groupby(list(BASKET_KEYS)).ngroup().to_numpy()
        products, first_row_idx, product_idx = np.unique(
            pdf.product_id, return_index=True, return_inverse=True
        )
        incidence = np.zeros((basket_idx.max() + 1, len(products)), np.float32)
        incidence[basket_idx, product_idx] = 1
        left_mask, right_mask = (
            pdf.block.to_numpy()[first_row_idx] == block for block in tile_key[:2]
        )
        cooccurrence = incidence[:, left_mask].T @ incidence[:, right_mask]
        i, j = np.nonzero(
            np.triu(cooccurrence, 1) if tile_key[0] == tile_key[1] else cooccurrence
        )
        pairs = np.sort([products[left_mask][i], products[right_mask][j]], axis=0)
        return pd.DataFrame(
            {
                **dict(zip(PAIR_KEYS, pairs)),
                "baskets": cooccurrence[i, j].astype(np.int64),
            }
        )

    tiled = items.selectExpr(
        "*",
        f"pmod(xxhash64(product_id), {num_product_blocks}) AS block",
        f"pmod(xxhash64({', '.join(BASKET_KEYS)}), {num_basket_blocks}) AS basket_block",
        f"explode(sequence(0, {num_product_blocks - 1})) AS other_block",
    ).withColumns(
        {
            "left": F.least("block", "other_block"),
            "right": F.greatest("block", "other_block"),
        }
    )
    tiles = tiled.drop("other_block").groupBy("left", "right", "basket_block")
    id_type = items.schema["product_id"].dataType.simpleString()
    return tiles.applyInPandas(
        count_tile_pairs, f"product_a {id_type}, product_b {id_type}, baskets long"
    )


def _join_product_counts(pairs: DataFrame, product_counts: DataFrame) -> DataFrame:
    """Join each product's `count` onto the pairs as `count_a` and `count_b`, defaulting to 0."""
    for side in "ab":
        pairs = lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"count_{side}"),
            [f"product_{side}"],
        )
    return pairs.fillna(0, ["count_a", "count_b"])


def _count_pairs_by_lookup(
    pair_counts: DataFrame,
    large_items: DataFrame,
    large_counts: DataFrame,
    threshold: int,
) -> DataFrame:
    """Count large baskets for the pairs in `pair_counts` that could reach the threshold.

    Pairs whose products are both frequent in large baskets are skipped; `_count_pairs_by_tile` counts those.
    """
    upper_bound = F.least("count_a", "count_b")
    a_is_rarer = F.col("count_a") <= F.col("count_b")
    candidates = (
        _join_product_counts(pair_counts, large_counts)
        .where(
            upper_bound.between(1, threshold - 1)
            & (F.col("baskets") + upper_bound >= threshold)
        )
        .select(
            *PAIR_KEYS,
            F.when(a_is_rarer, F.col("product_a"))
            .otherwise(F.col("product_b"))
            .alias("rarer"),
            F.when(a_is_rarer, F.col("product_b"))
            .otherwise(F.col("product_a"))
            .alias("product_id"),
        )
    )
    rare_items = lookup(
        large_items,
        large_counts.where(F.col("count") < threshold),
        ["product_id"],
        "left_semi",
    )
    joined = salted_join(
        materialize(candidates),
        rare_items.withColumnRenamed("product_id", "rarer"),
        ["rarer"],
        "inner",
    )
    return _aggregate_pairs(
        joined.join(large_items, [*BASKET_KEYS, "product_id"], "left_semi")
    )


def _count_pairs(
    items: DataFrame, threshold: int, small: int, tile_side: int
) -> DataFrame:
    """Count the baskets containing each pair. Counts are exact for every pair that reaches the threshold.

    Only small baskets are collected into arrays. Large baskets stay as one row per product.
    """
    large_keys = materialize(
        items.groupBy(*BASKET_KEYS).count().where(F.col("count") > small).drop("count")
    )
    small_items = repartition_if_small(
        lookup(items, large_keys, BASKET_KEYS, "left_anti"), *BASKET_KEYS
    )
    pair_counts = _count_small_basket_pairs(
        small_items.groupBy(*BASKET_KEYS).agg(
            F.collect_list("product_id").alias("products")
        )
    )
    num_large_baskets = large_keys.count()
    if not num_large_baskets:
        return pair_counts

    large_items = materialize(lookup(items, large_keys, BASKET_KEYS, "left_semi"))
    pair_counts = materialize(pair_counts)
    large_counts = materialize(large_items.groupBy("product_id").count())
    partial_counts = [
        pair_counts,
        _count_pairs_by_lookup(pair_counts, large_items, large_counts, threshold),
    ]
    frequent_in_large = large_counts.where(F.col("count") >= threshold)
    if num_frequent := frequent_in_large.count():
        num_blocks = (
            math.ceil(size / tile_side) for size in (num_frequent, num_large_baskets)
        )
        partial_counts.append(
            _count_pairs_by_tile(
                lookup(large_items, frequent_in_large, ["product_id"], "left_semi"),
                *num_blocks,
            )
        )
    return (
        union_by_name(partial_counts)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_pairs(
    sales: DataFrame,
    min_baskets: int = 2,
    min_share: Fraction = Fraction(1, 10_000),
    small: int = MAX_SMALL_BASKET_SIZE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets and `min_share` of all baskets, with confidence and lift.

    `small` (the maximum size of a small basket) and `tile_side` tune performance and do not change the result.
    """
    sales_with_day = sales.withColumn("day", F.unix_date(F.to_date("transaction_date")))
    items = materialize(aggregate_by(sales_with_day, [*BASKET_KEYS, "product_id"]))
    num_baskets = items.select(*BASKET_KEYS).distinct().count()
    threshold = max(min_baskets, math.ceil(min_share * num_baskets))
    frequent_products = materialize(
        items.groupBy("product_id").count().where(F.col("count") >= threshold)
    )
    items = materialize_next_stage(
        items, lambda df: lookup(df, frequent_products, ["product_id"], "left_semi")
    )

    pairs = _count_pairs(items, threshold, small, tile_side).where(
        F.col("baskets") >= threshold
    )
    confidence = F.col("baskets") / F.col("count_a")
    return _join_product_counts(pairs, frequent_products).select(
        *PAIR_KEYS,
        "baskets",
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("count_b")).alias("lift"),
    )
