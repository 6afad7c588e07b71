"""Jobs that build the datasets for the sales overview figure and the dashboard pages and filters."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import dashboards, reports
from tillbook.plans.base import load_fact, job

MONTH_KEYS = ("year", "month")
REGION_KEYS = ("city", "purchase_location", "payment_method")


@job
def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six data series for the sales overview figure."""
    return dashboards.sales_overview(
        load_fact(
            spark,
            folder,
            *MONTH_KEYS,
            *REGION_KEYS,
            "category",
            *reports.PRODUCT_COLUMNS
        )
    )


@job
def dashboard_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revenue page dataset: KPIs, the monthly trend and revenue by city."""
    return dashboards.dashboard_revenue(
        load_fact(spark, folder, *MONTH_KEYS, "city", *reports.KPI_COLUMNS)
    )


@job
def dashboard_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product page dataset: the top ten products, and revenue and units by category."""
    return dashboards.dashboard_products(
        load_fact(spark, folder, "category", *reports.PRODUCT_COLUMNS)
    )


@job
def dashboard_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category page dataset: monthly revenue by category and the discount analysis."""
    fact_df = load_fact(
        spark, folder, *MONTH_KEYS, "category", "transaction_id", "discount", "revenue"
    )
    return dashboards.dashboard_category_trends(fact_df)


@job
def dashboard_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the regional page dataset: revenue by city, channel and payment method."""
    return dashboards.dashboard_regions(
        load_fact(spark, folder, *REGION_KEYS, "revenue")
    )


@job
def dashboard_slicer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KPIs for every combination of the month, category, city and channel filters."""
    slicer_columns = (*MONTH_KEYS, "category", "city", "purchase_location")
    return dashboards.slicer_totals(
        load_fact(spark, folder, *slicer_columns, "customer_id", "quantity", "revenue")
    )
