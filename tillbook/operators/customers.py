"""Customer rankings, cohort retention and repurchase intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.operators.joins import with_broadcast_aggregate
from tillbook.operators.ordering import with_ordinal_rank, with_running_totals
from tillbook.operators.reports import revenue_by
from tillbook.operators.rfm import customer_totals
from tillbook.operators.shaping import aggregate_by


def rank_customers_by_spend(fact: DataFrame) -> DataFrame:
    """Rank customers by spend and by frequency, with rank 1 as the lowest.

    `top_share` is the cumulative share of total spend from this customer and all higher-ranked customers.
    """
    customers = (
        customer_totals(fact).filter(F.isnotnull("customer_id")).drop("last_purchase")
    )
    ranked = with_ordinal_rank(
        customers, "frequency", "customer_id", "frequency_rank"
    ).drop("frequency")
    cumulative = with_running_totals(
        ranked,
        [F.desc("monetary"), F.desc("customer_id")],
        customers=F.lit(1),
        spend=F.col("monetary"),
    )
    return cumulative.select(
        "customer_id",
        "monetary",
        (F.col("customers_total") - F.col("customers") + 1).alias("spend_rank"),
        "frequency_rank",
        safe_divide("spend", "spend_total").alias("top_share"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by month of first purchase."""
    customer_months = revenue_by(fact, "customer_id", "year", "month")
    month_start = F.make_date("year", "month", F.lit(1))
    cohorts = (
        customer_months.withColumn(
            "cohort", F.min(month_start).over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since",
            (F.col("year") - F.year("cohort")) * 12
            + F.col("month")
            - F.month("cohort"),
        )
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort",
        "months_since",
        "active_customers",
        "cohort_size",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarise the days between each repeat customer's purchases, flagging those inactive beyond their longest gap.

    The window has one row per purchase day, so the date range bounds the partition size for any customer.
    """
    purchase_days = sales.select(
        "customer_id", F.to_date("transaction_date").alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_stats = aggregate_by(
        purchase_days.withColumn("gap", F.datediff("day", previous_day).cast("long")),
        ["customer_id"],
        purchase_days=F.count("day"),
        mean_gap=F.avg("gap"),
        median_gap=F.median("gap"),
        max_gap=F.max("gap"),
        last_day=F.max("day"),
    )
    repeat_customers = with_broadcast_aggregate(
        interval_stats.filter(F.col("purchase_days") > 1),
        "latest_day",
        F.max("day"),
        over=purchase_days,
    )
    is_overdue = F.datediff("latest_day", "last_day") > F.col("max_gap")
    return repeat_customers.withColumn("is_overdue", is_overdue).drop(
        "last_day", "latest_day"
    )
