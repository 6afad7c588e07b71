"""Data quality jobs that profile the raw and cleaned data and audit the issues remaining after cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import audits, cleaning, date_repair, profiling, rfm
from tillbook.operators.feeds import normalize_missing_values
from tillbook.operators.ordering import with_row_number
from tillbook.operators.shaping import union_by_name
from tillbook.plans.base import load_fact, job, raw_rows, load_raw_rows_and_products
from tillbook.schemas import DATE_CELL, FEED_NAMES, PRODUCT_SHEET_NAME
from tillbook.sources.tables import read_feeds
from tillbook.storage import materialize


@job
def profile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw feed's shape and duplicate count, and each column's type and missing values."""
    return profiling.profile_tables(read_feeds(spark, folder))


@job
def profile_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and distinct values per column after cleaning."""
    return profiling.profile_columns(
        cleaning.clean_transactions(*load_raw_rows_and_products(spark, folder))
    )


@job
def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Count each known type of data quality issue per source system."""
    return profiling.summarize_quality_issues(raw_rows(spark, folder))


@job
def quantity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with a negative or zero quantity per feed. Reads only one column, so it is cheap to run often."""
    return profiling.count_quantity_violations(raw_rows(spark, folder), by=["source"])


@job
def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales per source whose date or price is still null after repair."""
    return profiling.count_nulls(
        load_fact(spark, folder, "source", "transaction_date", "price"), by=["source"]
    )


@job
def payment_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's raw rows by payment status, most frequent first."""
    return profiling.value_counts(
        raw_rows(spark, folder), "payment_status", by=["source"]
    )


@job
def preview_feeds(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Return the first rows of each raw feed, ordered by transaction ID."""
    columns = [
        "transaction_id",
        "payment_status",
        "customer_id",
        "product_id",
        "quantity",
    ]
    return union_by_name(
        profiling.preview(feed_df, columns, rows).select(
            F.lit(name).alias("source"), "*"
        )
        for name, feed_df in read_feeds(spark, folder).items()
    )


@job
def preview_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the product sheet, raw date cells, cleaned rows and RFM scores for manual inspection of a run."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    product_sheet_df = with_row_number(
        normalize_missing_values(products_df), ["row_no"]
    ).drop("row_no")
    date_cells_df = raw_df.filter(F.col("source") == FEED_NAMES[0]).select(
        "transaction_id", "transaction_date.*"
    )
    date_preview_df = profiling.preview(
        normalize_missing_values(date_cells_df), date_cells_df.columns, 20
    )
    clean_df = materialize(cleaning.clean_transactions(raw_df, products_df))
    segments_df = rfm.rfm_segments(cleaning.add_features(clean_df))
    previews = {
        PRODUCT_SHEET_NAME: product_sheet_df,
        "raw_dates": date_preview_df.select(
            "position", F.struct(*DATE_CELL.names).alias("transaction_date")
        ),
        "clean_transactions": profiling.preview(clean_df, clean_df.columns, 5),
        "rfm_segments": profiling.preview(segments_df, segments_df.columns, 10),
    }
    return union_by_name(
        profiling.unpivot_to_cells(df, name) for name, df in previews.items()
    )


@job
def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match negative-quantity rows to candidate original purchases; cleaning assumes these rows are returns."""
    return audits.match_returns(raw_rows(spark, folder))


@job
def failed_payment_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which failed payments have a matching successful row; cleaning assumes failures were retried."""
    return audits.find_failed_payment_retries(raw_rows(spark, folder))


@job
def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify transactions reported by both source systems as duplicates or ID collisions."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    return audits.reconcile_feeds(
        cleaning.sales_fact(audits.find_cross_source_transactions(raw_df), products_df)
    )


@job
def double_counted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sum monthly revenue from re-entered and cross-feed duplicates that deduplication does not remove."""
    return audits.summarize_double_counted_sales(load_fact(spark, folder))


@job
def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the product sheet against sales for unlisted, unsold and duplicate products and list price mismatches."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    return audits.audit_catalog(
        cleaning.sales_fact(
            raw_df, products_df, ["product_id", "product_name", "price"]
        ),
        products_df,
    )


@job
def price_outliers(spark: SparkSession, folder: str, factor: int = 5) -> DataFrame:
    """Find sales whose source price is a likely data entry error, with the revenue impact."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    unimputed_df = cleaning.clean_transactions(
        raw_df,
        keep=cleaning.required_raw_columns(["source", "transaction_id", "revenue"]),
    )
    return audits.find_price_outliers(unimputed_df, products_df, factor)


@job
def category_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the revenue that the category report attributes to a different category than the product sheet."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    fact_df = cleaning.sales_fact(
        raw_df, products_df, ["product_id", "category", "revenue"]
    )
    return audits.find_category_mismatches(fact_df, products_df)


@job
def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each breakdown with total revenue by reporting the revenue excluded due to null grouping keys."""
    grouping_keys = [
        key for grouping in audits.REPORT_KEYS.values() for key in grouping
    ]
    return audits.reconcile_report_totals(
        load_fact(spark, folder, *grouping_keys, "revenue")
    )


@job
def contact_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count email addresses and phone numbers that bypass PII masking because they appear in other text columns."""
    candidates_df = audits.filter_contact_leak_candidates(raw_rows(spark, folder))
    columns = ["source", "customer_id", *audits.UNMASKED_TEXT_COLUMNS]
    return audits.count_contact_leaks(
        cleaning.clean_transactions(candidates_df, keep=columns)
    )


@job
def suspect_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly revenue series, flagging months that likely result from swapped or invalid dates."""
    return audits.flag_suspect_months(
        load_fact(spark, folder, "transaction_date", "revenue")
    )


@job
def date_repair_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the monthly trend before and after correcting swapped dates."""
    return date_repair.monthly_repair_impact(*load_raw_rows_and_products(spark, folder))
