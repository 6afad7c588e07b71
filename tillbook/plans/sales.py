"""Jobs for sales KPIs, revenue breakdowns and discount analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, reports, trends
from tillbook.plans.base import load_fact, job, load_raw_rows_and_products


@job
def core_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, transaction and customer counts, average order value, average discount and units sold."""
    return reports.core_kpis(load_fact(spark, folder, *reports.KPI_COLUMNS))


@job
def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Format the core KPIs as display text."""
    return reports.format_kpi_cards(
        reports.core_kpis(load_fact(spark, folder, *reports.KPI_COLUMNS))
    )


@job
def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary that a batch run over these feeds would produce, without writing any output."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    return reports.run_summary(
        raw_df, cleaning.sales_fact(raw_df, products_df, reports.SUMMARY_COLUMNS)
    )


@job
def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by category, in descending order."""
    return reports.revenue_by_category(load_fact(spark, folder, "category", "revenue"))


@job
def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by city, in descending order."""
    return reports.revenue_by_city(load_fact(spark, folder, "city", "revenue"))


@job
def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue for each month with sales, in chronological order."""
    return reports.revenue_by_month(
        load_fact(spark, folder, "year", "month", "revenue")
    )


@job
def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue and its growth over the previous month with sales."""
    return reports.with_month_over_month_growth(
        reports.revenue_by_month(load_fact(spark, folder, "year", "month", "revenue"))
    )


@job
def monthly_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, discount and new or lost product effects."""
    columns = (*trends.MONTH_KEYS, "product_id", "price", "quantity", "revenue")
    return trends.growth_drivers(load_fact(spark, folder, *columns))


@job
def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and revenue share by payment method."""
    return reports.revenue_by_payment_method(
        load_fact(spark, folder, "payment_method", "revenue")
    )


@job
def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compare online and offline revenue."""
    return reports.revenue_by_channel(
        load_fact(spark, folder, "purchase_location", "revenue")
    )


@job
def revenue_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekend and weekday revenue."""
    return reports.revenue_by_weekend(load_fact(spark, folder, "is_weekend", "revenue"))


@job
def revenue_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue for each of the seven days of the week."""
    return reports.revenue_by_day_of_week(
        load_fact(spark, folder, "day_of_week", "revenue")
    )


@job
def daily_revenue_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per city, flagging days that exceed twice the mean of the preceding four weeks."""
    return trends.flag_daily_revenue_peaks(
        load_fact(spark, folder, "city", "transaction_date", "revenue")
    )


@job
def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average discount, revenue and transaction count per category."""
    return reports.discount_impact(
        load_fact(spark, folder, "category", "transaction_id", "discount", "revenue")
    )


@job
def discount_level_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compare units and revenue per sale at each discount level with the category's undiscounted baseline."""
    return trends.discount_level_response(
        load_fact(spark, folder, "category", "discount", "quantity", "revenue")
    )


@job
def fit_discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear regressions of units and revenue per sale on the discount."""
    return trends.fit_discount_response(
        load_fact(spark, folder, "category", "discount", "quantity", "revenue")
    )
