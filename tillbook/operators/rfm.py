"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    ColumnOrName,
    as_column,
    count_true,
    explode_structs,
    make_struct,
)
from tillbook.functions.dates import elapsed_days, midnight_literal
from tillbook.functions.money import safe_divide, total
from tillbook.operators.joins import with_broadcast_aggregate
from tillbook.operators.ordering import (
    descending_order,
    sort_single_partition,
    with_position,
)
from tillbook.operators.scoring import with_quantile_score, with_rank_quantile_scores
from tillbook.operators.shaping import aggregate_by
from tillbook.schemas import MONEY_TOTAL
from tillbook.storage import materialize

INPUT_COLUMNS = ("customer_id", "transaction_id", "transaction_date", "revenue")

SCORE_COLUMNS = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
MEASURES = tuple(SCORE_COLUMNS)

# Segments from best to worst, and the minimum RFM score for each segment except the last.
SEGMENTS = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk")
SEGMENT_THRESHOLDS = (10, 7, 5)


def segment_label(
    rfm_score: ColumnOrName, thresholds: Sequence[int] = SEGMENT_THRESHOLDS
) -> Column:
    """Map a total RFM score to its segment label, or to null if the score is null."""
    score = as_column(rfm_score)
    cases = [
        F.when(score >= threshold, segment)
        for segment, threshold in zip(SEGMENTS, thresholds)
    ]
    return F.coalesce(*cases, F.when(F.isnotnull(score), SEGMENTS[-1]))


def customer_totals(fact: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Aggregate last purchase, frequency and spend per customer. Null customer IDs form their own group."""
    return fact.groupBy(*by, "customer_id").agg(*_customer_aggregates())


def _customer_aggregates() -> list[Column]:
    return [
        F.max("transaction_date").alias("last_purchase"),
        F.count("transaction_id").alias("frequency"),
        total("revenue").alias("monetary"),
    ]


def combine_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial `customer_totals`, computed over disjoint sets of sales, into overall totals."""
    return totals.groupBy(*by, "customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").cast(MONEY_TOTAL).alias("monetary"),
    )


def with_snapshot_date(
    df: DataFrame, date_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `snapshot`, one day after the latest date in the data, so results do not depend on the run date."""
    return with_broadcast_aggregate(
        df, "snapshot", F.max(date_column) + F.expr("INTERVAL 24 HOURS"), by
    )


def with_recency(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `recency`, the whole days from the last purchase to the snapshot, and drop null customer IDs."""
    with_snapshot = with_snapshot_date(materialize(totals), "last_purchase", by).filter(
        F.isnotnull("customer_id")
    )
    recency = elapsed_days("last_purchase", "snapshot").alias("recency")
    return with_snapshot.select(
        *by,
        "customer_id",
        "snapshot",
        "last_purchase",
        recency,
        "frequency",
        "monetary"
    )


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer. Recency is null if no sale has a date."""
    return with_recency(customer_totals(fact))


def with_segment(scored: DataFrame) -> DataFrame:
    """Add `rfm_score`, the sum of the three scores, and the corresponding `segment`."""
    with_rfm_score = scored.withColumn(
        "rfm_score", F.expr(" + ".join(SCORE_COLUMNS.values()))
    )
    return with_rfm_score.withColumn("segment", segment_label("rfm_score"))


def score_customers(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score `rfm_metrics` by quartile from 1 (worst) to 4 (best) and assign segments."""
    scored = with_rank_quantile_scores(
        metrics, {"f_score": "frequency", "m_score": "monetary"}, "customer_id", by=by
    )
    scored = with_quantile_score(
        scored, "recency", labels=(4, 3, 2, 1), name="r_score", by=by
    )
    return with_segment(
        scored.select(*by, "customer_id", *MEASURES, *SCORE_COLUMNS.values())
    )


def rfm_segments(fact: DataFrame) -> DataFrame:
    """Return each customer's RFM metrics, quartile scores and segment."""
    return score_customers(rfm_metrics(fact))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Count customers per segment, in descending order."""
    counts = aggregate_by(segments, ["segment"], customers=F.count("*"))
    return sort_single_partition(
        with_position(counts, descending_order("customers", "segment")), "position"
    )


def score_ranges(segments: DataFrame) -> DataFrame:
    """Return the customer count and the minimum and maximum value for each measure and score."""
    measure_scores = explode_structs(
        make_struct(
            measure=F.lit(measure), score=score, value=F.col(measure).cast("double")
        )
        for measure, score in SCORE_COLUMNS.items()
    )
    return aggregate_by(
        segments.select(measure_scores),
        ["measure", "score"],
        customers=F.count("*"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )


def segment_category_mix(fact: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and average discount by segment and category.

    Sales are pre-aggregated to one row per customer and category. The segments are derived from that same
    table, and joining back to it avoids skew from high-volume customers.
    """
    category_totals = materialize(
        fact.groupBy("customer_id", "category").agg(
            *_customer_aggregates(),
            F.sum("discount").alias("discounts"),
            F.count("*").alias("sales")
        )
    )
    segments = score_customers(with_recency(combine_totals(category_totals))).select(
        "customer_id", "segment"
    )
    mix = aggregate_by(
        category_totals.join(segments, "customer_id"),
        ["segment", "category"],
        customers=F.count("*"),
        revenue=F.sum("monetary"),
        avg_discount=F.sum("discounts") / F.sum("sales"),
    )
    return mix.withColumn(
        "revenue_share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy("segment"))),
    )


def customer_profiles(fact: DataFrame) -> DataFrame:
    """Return each customer's distinct product count and total units, with their RFM metrics, scores and segment."""
    measures = [
        *_customer_aggregates(),
        F.sum("quantity").cast("double").alias("units"),
    ]
    product_totals = materialize(
        fact.groupBy("customer_id", "product_id").agg(*measures)
    )
    purchase_stats = product_totals.groupBy("customer_id").agg(
        F.count("product_id").alias("products"), F.sum("units").alias("units")
    )
    return purchase_stats.join(
        score_customers(with_recency(combine_totals(product_totals))), "customer_id"
    ).drop("rfm_score")


def segment_migration(fact: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Count customer transitions between segments across consecutive cutoff dates.

    Segments at each cutoff are based on the sales dated before it. Sales are scanned once and aggregated per
    customer and interval between cutoffs, then all cutoffs are scored together.
    """
    cutoffs = sorted(set(cutoffs))
    interval_index = count_true(
        F.col("transaction_date") >= midnight_literal(cutoff) for cutoff in cutoffs
    )
    later_cutoffs = F.slice(F.lit(cutoffs), F.col("passed") + 1, len(cutoffs))
    partial_totals = customer_totals(
        fact, by=[interval_index.alias("passed")]
    ).withColumn("cutoff", F.explode(later_cutoffs))
    by = ["cutoff"]
    segments = score_customers(with_recency(combine_totals(partial_totals, by), by), by)
    previous_segment = F.lag("segment", default="New").over(
        Window.partitionBy("customer_id").orderBy("cutoff")
    )
    return (
        segments.select(
            "cutoff",
            previous_segment.alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .filter(F.col("cutoff") > cutoffs[0])
        .groupBy("cutoff", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )
