"""Machine learning jobs trained on sales. Where a job takes a cutoff, later sales are held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import categories, clustering, forecast, lapse, recommendations
from tillbook.operators import rfm
from tillbook.plans.base import load_fact, job, load_sales_with_duplicates


@job
def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four groups, as an alternative to the fixed-threshold RFM segments."""
    return clustering.cluster_customers(
        rfm.rfm_segments(load_fact(spark, folder, *rfm.INPUT_COLUMNS))
    )


@job
def predict_customer_lapse(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each customer's churn probability (no purchase in the 90 days from the cutoff), alongside actuals."""
    return lapse.predict_lapse(
        load_sales_with_duplicates(spark, folder, "customer_id", "transaction_date"),
        cutoff,
    )


@job
def forecast_category_revenue(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast daily revenue per standard category for the four weeks from the cutoff, alongside actuals."""
    return forecast.forecast_revenue(
        load_fact(spark, folder, "category", "transaction_date", "revenue"), cutoff
    )


@job
def infer_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category from each product name, for sales whose category is missing or unmapped."""
    return categories.infer_categories(
        load_fact(spark, folder, "product_name", "category")
    )


@job
def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 10, 1), k: int = 5
) -> DataFrame:
    """Recommend new products to each customer, based on purchases before the cutoff."""
    sales_df = load_sales_with_duplicates(
        spark, folder, "customer_id", "product_id", "transaction_date"
    )
    return recommendations.recommend(sales_df, cutoff, k)
