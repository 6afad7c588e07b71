"""Jobs for customer segmentation, ranking, retention and identity resolution."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers, identities, rfm
from tillbook.plans.base import load_fact, job, load_sales_with_duplicates

QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)


@job
def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and spend per customer, as of the day after the latest sale."""
    return rfm.rfm_metrics(load_fact(spark, folder, *rfm.INPUT_COLUMNS))


@job
def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer RFM quartile scores and the corresponding segment."""
    return rfm.rfm_segments(load_fact(spark, folder, *rfm.INPUT_COLUMNS))


@job
def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's distinct product count, units bought, RFM scores and segment."""
    return rfm.customer_profiles(
        load_fact(spark, folder, *rfm.INPUT_COLUMNS, "product_id", "quantity")
    )


@job
def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per segment, in descending order."""
    return rfm.segment_distribution(
        rfm.rfm_segments(load_fact(spark, folder, *rfm.INPUT_COLUMNS))
    )


@job
def rfm_score_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range of recency, frequency and spend values covered by each score."""
    return rfm.score_ranges(
        rfm.rfm_segments(load_fact(spark, folder, *rfm.INPUT_COLUMNS))
    )


@job
def segment_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize purchases and discounts by segment and category."""
    return rfm.segment_category_mix(
        load_fact(spark, folder, *rfm.INPUT_COLUMNS, "category", "discount")
    )


@job
def segment_migration(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Count customer transitions between segments across consecutive cutoff dates."""
    return rfm.segment_migration(load_fact(spark, folder, *rfm.INPUT_COLUMNS), cutoffs)


@job
def customer_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by spend and by frequency, with their cumulative revenue share."""
    return customers.rank_customers_by_spend(
        load_fact(spark, folder, *rfm.INPUT_COLUMNS)
    )


@job
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly active customers and revenue for each cohort, defined by month of first purchase."""
    return customers.cohort_retention(
        load_fact(spark, folder, "customer_id", "year", "month", "revenue")
    )


@job
def repurchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repeat customer's repurchase intervals and flag whether their next purchase is overdue."""
    return customers.compute_repurchase_intervals(
        load_sales_with_duplicates(spark, folder, "customer_id", "transaction_date")
    )


@job
def link_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs that are linked, directly or transitively, by a shared masked email or phone."""
    return identities.resolve_customer_identities(
        load_sales_with_duplicates(
            spark, folder, "customer_id", *identities.TOKEN_COLUMNS
        )
    )
