"""Jobs that run the individual cleaning steps and build the sales fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (
    cleaning,
    date_repair,
    feeds,
    pricing,
    profiling,
    rejections,
)
from tillbook.plans.base import (
    job,
    resolve_output_folder,
    raw_rows,
    load_raw_rows_and_products,
)
from tillbook.sinks.exports import write_fact_parquet
from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import read_feeds


def _flatten_raw_columns(raw_df: DataFrame) -> DataFrame:
    return feeds.flatten_date_cell(raw_df.selectExpr("source", "* EXCEPT (source)"))


@job
def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw rows of both feeds, tagging each row with its source."""
    raw_df = feeds.union_sources(read_feeds(spark, folder, allow_missing=True))
    return feeds.normalize_missing_values(_flatten_raw_columns(raw_df))


@job
def deduplicate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each feed's raw rows and count the occurrences of each row."""
    return feeds.deduplicate_with_counts(_flatten_raw_columns(raw_rows(spark, folder)))


@job
def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct date cell with its parsed timestamp, to identify parse failures."""
    return profiling.profile_date_parsing(raw_rows(spark, folder))


@job
def repair_swapped_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose datetime has day and month swapped, with the corrected date and supporting evidence."""
    return date_repair.find_swapped_dates(raw_rows(spark, folder))


@job
def fill_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing prices from the product sheet and return each raw row's price and its origin."""
    return pricing.classify_price_origins(*load_raw_rows_and_products(spark, folder))


@job
def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's category spellings with their standardized category, to identify unmapped values."""
    return profiling.category_spellings(raw_rows(spark, folder))


@job
def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw product name, channel, customer name and city with its cleaned value."""
    return profiling.profile_text_cleaning(raw_rows(spark, folder))


@job
def mask_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each raw row's email address and phone number with deterministic pseudonyms."""
    contacts_df = raw_rows(spark, folder).select(
        "source", "transaction_id", "customer_id", *cleaning.CONTACT_COLUMNS
    )
    return cleaning.mask_pii(contacts_df)


@job
def invalid_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales that are dropped only because their discount is out of range."""
    sales_df = cleaning.filter_positive_quantity(
        cleaning.filter_successful_payments(raw_rows(spark, folder))
    )
    output_columns = [
        "source",
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "discount",
        "transaction_date",
    ]
    return cleaning.repair_sales(
        feeds.drop_exact_duplicates(
            cleaning.find_invalid_discounts(sales_df), keep=output_columns
        )
    )


@job
def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, dropped and remaining rows at each cleaning step."""
    return rejections.cleaning_funnel(raw_rows(spark, folder))


@job
def quarantine_rejected_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine every row dropped by cleaning, with its rejection reason, for correction in the source systems."""
    rejected_df = rejections.get_rejected_rows(raw_rows(spark, folder))
    return write_parquet(
        rejected_df, resolve_output_folder(spark, output), "quarantine"
    )


@job
def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return validated, deduplicated, standardized and pseudonymized sales from both feeds."""
    return cleaning.clean_transactions(*load_raw_rows_and_products(spark, folder))


@job
def build_sales_fact(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    repair_dates: bool = False,
) -> DataFrame:
    """Write the cleaned sales, with revenue and calendar features, to a table partitioned by month.

    If `repair_dates` is set, the date cells reported by `repair_swapped_dates` are corrected first.
    """
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    fact_df = cleaning.sales_fact(
        date_repair.repair_swapped_dates(raw_df) if repair_dates else raw_df,
        products_df,
    )
    return write_fact_parquet(fact_df, resolve_output_folder(spark, output))
