"""Approximate versions of the most expensive reports, built on fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import alias_columns, explode_structs, make_struct
from tillbook.functions.dates import period_label
from tillbook.functions.money import total
from tillbook.operators import rfm
from tillbook.operators.joins import with_broadcast_aggregate
from tillbook.operators.scoring import count_cuts_below
from tillbook.operators.shaping import (
    aggregate_by,
    aggregate_grouping_sets,
    append_null_row,
)

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch has an error of at most 3.5 / size of the row count; this keeps it under 4% of the threshold.
COUNTERS_PER_HEAVY_HITTER = 100

GRAINS = {
    "month_city": ["period", "city"],
    "month": ["period"],
    "city": ["city"],
    "all": [],
}


def estimate_distinct_kpis(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and transactions by month and city, by each alone and overall.

    Sketches are built once, at the finest grain, and merged for the coarser grains.
    """
    id_columns = {"customers": "customer_id", "transactions": "transaction_id"}
    sketches = sales.groupBy("year", "month", "city").agg(
        F.count("*").alias("row_count"),
        *alias_columns(
            {
                name: F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS)
                for name, column in id_columns.items()
            }
        ),
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in id_columns
    }
    finest_grain = append_null_row(sketches.withColumn("period", period_label()))
    merged = aggregate_grouping_sets(
        finest_grain, GRAINS, row_count=total("row_count"), **estimates
    ).filter("keyed")
    return merged.select(
        F.col("grouping").alias("grain"), "period", "city", "row_count", *id_columns
    )


def estimate_order_value_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of revenue per sale in each category. Results are observed values, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    categories = aggregate_by(
        fact, ["category"], row_count=F.count("revenue"), order_values=quantiles
    )
    exploded_quantiles = explode_structs(
        make_struct(
            pct=F.lit(percentile),
            row_count="row_count",
            order_value=F.get("order_values", index),
        )
        for index, percentile in enumerate(percentiles)
    )
    return categories.filter(F.col("row_count") > 0).select(
        "category", exploded_quantiles
    )


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Segment the customers from `rfm_metrics` by approximate quartiles, avoiding a sort.

    Equal values always get the same score. Customers without a dated sale are excluded.
    """
    customers = metrics.filter(F.isnotnull("last_purchase")).select(
        "customer_id", *rfm.MEASURES
    )
    values = {name: F.col(name).cast("double") for name in rfm.MEASURES}
    quartiles = {
        name: F.percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        for name, value in values.items()
    }
    buckets = {
        name: count_cuts_below(value, F.col("_cuts")[name], 3)
        for name, value in values.items()
    }
    scored = with_broadcast_aggregate(
        customers, "_cuts", make_struct(**quartiles)
    ).withColumns(
        {
            "r_score": 4 - buckets["recency"],
            "f_score": 1 + buckets["frequency"],
            "m_score": 1 + buckets["monetary"],
        }
    )
    return rfm.with_segment(scored).drop("_cuts", "rfm_score")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of the rows, in one pass without shuffling input rows.

    Values down to 75% of `min_share` are also reported, so that sketch error causes no false negatives.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(COUNTERS_PER_HEAVY_HITTER / min_share)
    sketches = {
        name: F.call_function(
            "approx_top_k", name, F.lit(top_k), F.lit(max_items_tracked)
        )
        for name in columns
    }
    top_items = df.agg(F.count("*").alias("_rows"), *alias_columns(sketches))
    return (
        top_items.select(
            "_rows",
            explode_structs(
                make_struct(dimension=F.lit(name), hitters=name) for name in columns
            ),
        )
        .select("_rows", "dimension", F.inline("hitters").alias("id", "row_estimate"))
        .filter(
            F.isnotnull("id")
            & (F.col("row_estimate") >= 0.75 * min_share * F.col("_rows"))
        )
        .drop("_rows")
    )
