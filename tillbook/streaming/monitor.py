"""Hourly data quality metrics for each source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import hour_start, normalize_date
from tillbook.operators.cleaning import (
    violates_rule,
    has_positive_quantity,
    has_status,
    has_valid_discount,
)
from tillbook.schemas import LONG, TEXT, TIMESTAMP, build_schema
from tillbook.sinks.tables import KeyedTable
from tillbook.storage import join_path

KEY_COLUMNS = ("source", "hour_start")
COUNT_COLUMNS = (
    "row_count",
    "unsuccessful",
    "missing_prices",
    "bad_quantities",
    "bad_discounts",
    "undated",
    "late",
)


def hourly_defects(arrivals: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Count total rows and rows with each defect, per source and hour received.

    Streaming state is one row per source and hour, so it stays small without a watermark.
    """
    parsed_df = arrivals.withColumn("sold_at", normalize_date("transaction_date"))
    late_cutoff = F.col("received_at") - F.expr(f"INTERVAL {late_after_hours:d} HOURS")
    return parsed_df.groupBy(
        "source", hour_start("received_at").alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(violates_rule(has_status())).alias("unsuccessful"),
        F.count_if(F.isnull("price") | F.isnan("price")).alias("missing_prices"),
        F.count_if(violates_rule(has_positive_quantity())).alias("bad_quantities"),
        F.count_if(violates_rule(has_valid_discount())).alias("bad_discounts"),
        F.count_if(F.isnull("sold_at")).alias("undated"),
        F.count_if(F.col("sold_at") < late_cutoff).alias("late"),
    )


def _get_latest_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per source and hour. Running counts never decrease, so the maximum is the latest."""
    return hours.groupBy(*KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in COUNT_COLUMNS)
    )


def get_defect_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sink table for the updated rows of a streaming `hourly_defects` query."""
    schema = build_schema(
        source=TEXT, hour_start=TIMESTAMP, **dict.fromkeys(COUNT_COLUMNS, LONG)
    )
    return KeyedTable(
        spark, join_path(root, "hourly_defects"), schema, _get_latest_counts
    )
