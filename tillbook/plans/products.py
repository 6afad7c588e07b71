"""Jobs for product performance, product name matching and list price reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import (
    baskets,
    cleaning,
    name_matching,
    pricing,
    reports,
    trends,
)
from tillbook.plans.base import (
    load_fact,
    job,
    load_raw_rows_and_products,
    load_sales_with_duplicates,
)
from tillbook.schemas import PRODUCT_SHEET_NAME
from tillbook.sources.tables import read_table, read_tables


@job
def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, units and transactions per product name, ranked by revenue."""
    return reports.product_performance(
        load_fact(spark, folder, *reports.PRODUCT_COLUMNS)
    )


@job
def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue."""
    return reports.top_products(load_fact(spark, folder, *reports.PRODUCT_COLUMNS), k)


@job
def top_products_by_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` products per city, with their share of the city's revenue."""
    return trends.top_products_by_city(
        load_fact(spark, folder, "city", "product_name", "quantity", "revenue"), k
    )


@job
def product_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per product."""
    return trends.product_monthly_growth(
        load_fact(spark, folder, "product_name", "year", "month", "revenue")
    )


@job
def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that customers frequently buy on the same day, with confidence and lift."""
    return baskets.find_frequent_pairs(
        load_sales_with_duplicates(
            spark, folder, "customer_id", "product_id", "transaction_date"
        )
    )


@job
def match_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match misspelled product names to the catalog, since each spelling gets its own product report row."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    return name_matching.match_product_names(
        cleaning.clean_transactions(raw_df, keep=["product_name"]), products_df
    )


@job
def fill_prices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """For each arrival with a missing price, look up the list price as of the time it was received."""
    tables = read_tables(
        spark, folder, "feed_arrivals", PRODUCT_SHEET_NAME, "product_updates"
    )
    return pricing.prices_as_of(*tables.values())


@job
def restate_filled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue impact of re-imputing missing prices from the updated catalog."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    unimputed_df = cleaning.clean_transactions(
        raw_df, keep=cleaning.required_raw_columns(["revenue"])
    )
    return pricing.restate_imputed_prices(
        unimputed_df, products_df, read_table(spark, folder, "product_updates")
    )
