"""Top-k recommendations of products that a customer has not yet bought.

Products are first clustered by label propagation on the customer-product graph. In alternating steps, each customer
takes the most overrepresented group among their products, and each product the most overrepresented among its buyers.
A product's score is the customer's affinity for its group, smoothed towards the global prior for short histories,
times the product's share of that group. All purchases are used, and the cost is linear in their number.

The top k by that score is exact. Products within a group rank the same for every customer, as do the products of
all groups that a customer has not bought from, so only the top of each ranking needs to be scored.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import midnight_literal
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import (
    descending_order,
    with_row_number,
    top_k_per_group,
)
from tillbook.operators.shaping import aggregate_by, repeat_rows, union_by_name
from tillbook.storage import materialize_next_stage, materialize

# Any number of iterations gives a complete model; more iterations give larger groups.
PROPAGATION_ITERATIONS = 4
# A group is scored by its votes in excess of this multiple of the votes expected from its size alone.
MIN_LIFT = 8.0
# Weight of the global group distribution, as an equivalent number of the customer's own purchases.
PRIOR_WEIGHT = 30

# Maps each key to its purchase count column in the output of `get_purchased_products`.
_PURCHASE_COUNT_COLUMNS = {"customer_id": "history", "product_id": "buyers"}


def get_purchased_products(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct customer-product pairs bought before the cutoff.

    `history` is the customer's product count and `buyers` is the product's customer count.
    """

    def with_counts(pairs: DataFrame) -> DataFrame:
        result = pairs
        for key, count_column in _PURCHASE_COUNT_COLUMNS.items():
            result = lookup(
                result, pairs.groupBy(key).agg(F.count("*").alias(count_column)), [key]
            )
        return result

    first_purchases = aggregate_by(
        sales, list(_PURCHASE_COUNT_COLUMNS), first_bought=F.min("transaction_date")
    )
    pairs = first_purchases.filter(
        F.col("first_bought") < midnight_literal(cutoff)
    ).drop("first_bought")
    return materialize_next_stage(materialize(pairs), with_counts)


def _propagate_labels(
    purchases: DataFrame,
    source_labels: DataFrame,
    source_key: str,
    target_key: str,
    total_purchases: int,
) -> DataFrame:
    """Return each target's `purchases`, its neighbors' most overrepresented `group`, and the vote margin (`lead`)."""
    group_sizes = source_labels.groupBy("group").agg(F.sum("purchases").alias("size"))
    votes = (
        lookup(purchases, source_labels.select(source_key, "group"), [source_key])
        .groupBy(target_key, _PURCHASE_COUNT_COLUMNS[target_key], "group")
        .count()
    )
    margin = (
        F.col("count")
        - MIN_LIFT
        * F.col(_PURCHASE_COUNT_COLUMNS[target_key])
        * F.col("size")
        / total_purchases
    )
    return (
        lookup(votes, group_sizes, ["group"])
        .groupBy(
            target_key, F.col(_PURCHASE_COUNT_COLUMNS[target_key]).alias("purchases")
        )
        .agg(F.max(F.struct(margin.alias("lead"), "group")).alias("best"))
        .select(target_key, "purchases", "best.*")
    )


def cluster_products(
    purchases: DataFrame, iterations: int = PROPAGATION_ITERATIONS
) -> DataFrame:
    """Return each product's `purchases` and `group`, using label propagation.

    Each product starts in its own group and falls back to it if no group has a positive vote margin.
    """
    total_purchases = purchases.count()
    initial_group = F.col("product_id")
    assignments = materialize(
        purchases.select(
            "product_id",
            F.col("buyers").alias("purchases"),
            initial_group.alias("group"),
        ).distinct()
    )
    group = F.when(F.col("lead") > 0, F.col("group")).otherwise(initial_group)
    for _ in range(iterations):
        assignments = materialize_next_stage(
            assignments,
            lambda products: _propagate_labels(
                purchases, products, "product_id", "customer_id", total_purchases
            ),
        )
        assignments = materialize_next_stage(
            assignments,
            lambda customers: _propagate_labels(
                purchases, customers, *_PURCHASE_COUNT_COLUMNS, total_purchases
            ).withColumn("group", group),
        )
    return assignments


def _fetch_top_candidates(requests: DataFrame, ranking: DataFrame) -> DataFrame:
    """For each request row, fetch the next `needed` products in `ranking` after rank `before`."""
    ranks = repeat_rows(requests, "needed", "step").withColumn(
        "place", F.col("before") + F.col("step")
    )
    return lookup(
        materialize(ranks.drop("needed", "before", "step")), ranking, ["place"], "inner"
    )


def recommend(sales: DataFrame, cutoff: date, k: int = 5) -> DataFrame:
    """Return each customer's top `k` products among those not bought before the cutoff. Later sales are ignored."""
    purchases = get_purchased_products(sales, cutoff)
    products = cluster_products(purchases)
    popularity_order = descending_order("purchases", "product_id")
    global_ranking, group_ranking = (
        materialize(with_row_number(products, keys, "place"))
        for keys in (popularity_order, ["group", *popularity_order])
    )
    group_stats = group_ranking.groupBy("group").agg(
        F.sum("purchases").alias("size"),
        F.count("*").alias("members"),
        (F.min("place") - 1).alias("before"),
    )

    customer_group_counts = (
        lookup(purchases, products, ["product_id"])
        .groupBy("customer_id", "history", "group")
        .count()
    )
    group_requests = lookup(customer_group_counts, group_stats, ["group"]).selectExpr(
        "customer_id",
        "history",
        "count / size AS liking",
        "before",
        f"least(count + {k:d}, members) AS needed",
    )
    global_requests = purchases.selectExpr(
        "customer_id",
        "history",
        "0D AS liking",
        "0L AS before",
        f"history + {k:d} AS needed",
    )
    candidates = union_by_name(
        [
            _fetch_top_candidates(group_requests, group_ranking),
            _fetch_top_candidates(global_requests.distinct(), global_ranking),
        ]
    )

    prior = PRIOR_WEIGHT / max(purchases.count(), 1)
    score = (
        F.col("purchases")
        * (F.col("liking") + prior)
        / (F.col("history") + PRIOR_WEIGHT)
    )
    scored = (
        candidates.groupBy(*_PURCHASE_COUNT_COLUMNS)
        .agg(F.max(score).alias("score"))
        .join(purchases, list(_PURCHASE_COUNT_COLUMNS), "left_anti")
    )
    recommendations = top_k_per_group(
        scored, k, descending_order("score", "product_id"), by=["customer_id"]
    )
    return recommendations.select("customer_id", "position", "product_id", "score")
