"""Approximate aggregation jobs that avoid the shuffle cost of exact counts and ranks."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import estimates, rfm
from tillbook.plans.base import load_fact, job, raw_rows


@job
def approx_distinct_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and transaction counts by month and city, with totals."""
    return estimates.estimate_distinct_kpis(
        load_fact(
            spark, folder, "year", "month", "city", "customer_id", "transaction_id"
        )
    )


@job
def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per category to show the distribution behind the average."""
    return estimates.estimate_order_value_quantiles(
        load_fact(spark, folder, "category", "revenue")
    )


@job
def approx_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign RFM segments using approximate quartiles instead of exact ranks."""
    return estimates.rfm_segments(
        rfm.rfm_metrics(load_fact(spark, folder, *rfm.INPUT_COLUMNS))
    )


@job
def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customer and product IDs that each appear in at least 1% of raw feed rows."""
    return estimates.find_heavy_hitters(
        raw_rows(spark, folder), ["customer_id", "product_id"]
    )
