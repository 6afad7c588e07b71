"""Sales reports built from the fact table. Grouped reports exclude rows with a null grouping key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import alias_columns, explode_structs, make_struct
from tillbook.functions.dates import DAY_NAMES, is_weekend, month_name, weekend_label
from tillbook.functions.money import (
    exact_mean,
    format_kpi,
    percent_change,
    safe_divide,
    round_scaled,
    total,
)
from tillbook.operators.ordering import (
    descending_order,
    with_row_number,
    sort_by_period,
    sort_single_partition,
    top_k_per_group,
    with_position,
)
from tillbook.operators.shaping import aggregate_by, labels

KPI_COLUMNS = ("transaction_id", "customer_id", "revenue", "discount", "quantity")
PRODUCT_COLUMNS = ("product_name", "transaction_id", "revenue", "quantity")
SUMMARY_COLUMNS = ("customer_id", "product_name", "city", "transaction_date", "revenue")

# Maps each KPI column to its card label and display format.
KPI_CARDS = {
    "total_revenue": ("Total Revenue", "money"),
    "total_transactions": ("Total Transactions", "count"),
    "total_customers": ("Total Unique Customers", "count"),
    "avg_order_value": ("Average Order Value", "money"),
    "avg_discount": ("Average Discount", "percent"),
    "units_sold": ("Total Units Sold", "count"),
}


def core_kpis(fact: DataFrame) -> DataFrame:
    """Compute the six core KPIs as one row. Transactions are a distinct count; order value is averaged per row."""
    return fact.agg(
        total("revenue").alias("total_revenue"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("total_customers"),
        exact_mean("revenue").alias("avg_order_value"),
        F.avg("discount").alias("avg_discount"),
        total("quantity").alias("units_sold"),
    )


def format_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Unpivot the `core_kpis` row into six rows, each with a label and a formatted value."""
    cards = (
        make_struct(
            position=F.lit(position).cast("long"),
            label=F.lit(label),
            display=format_kpi(kpi, display_format),
        )
        for position, (kpi, (label, display_format)) in enumerate(
            KPI_CARDS.items(), start=1
        )
    )
    return kpis.select(explode_structs(cards))


def revenue_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Sum `revenue` grouped by `keys`."""
    return aggregate_by(fact, keys, revenue=total("revenue"))


def _rank_by_revenue(fact: DataFrame, key: str) -> DataFrame:
    totals = aggregate_by(fact, [key], total_revenue=total("revenue"))
    return sort_single_partition(
        with_position(totals, descending_order("total_revenue", key)), "position"
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Return revenue per category in descending order."""
    return _rank_by_revenue(fact, "category")


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """Return revenue per city in descending order."""
    return _rank_by_revenue(fact, "city")


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, in chronological order."""
    monthly = revenue_by(fact, "year", "month")
    return sort_by_period(
        monthly.select(
            "year", "month", month_name("month").alias("month_name"), "revenue"
        )
    )


def with_month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Add the previous month's revenue and the percentage growth, skipping months missing from the input."""
    with_previous = monthly.withColumn(
        "prev_revenue", F.lag("revenue").over(Window.orderBy("year", "month"))
    )
    return sort_by_period(
        with_previous.withColumn(
            "growth_pct", percent_change("revenue", "prev_revenue")
        )
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, units sold and the count of non-null transaction IDs by product name."""
    return aggregate_by(
        fact,
        ["product_name"],
        total_revenue=total("revenue"),
        units_sold=total("quantity"),
        transactions=F.count("transaction_id"),
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Return `product_totals` with each product's rank by revenue."""
    return with_row_number(
        product_totals(fact), descending_order("total_revenue", "product_name")
    )


def top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` rows of `product_performance` without a full sort."""
    totals = product_totals(fact)
    return top_k_per_group(
        totals, k, descending_order("total_revenue", "product_name")
    ).select("position", *totals.columns)


def with_share_of_total(report: DataFrame, measure: str) -> DataFrame:
    """Add `share_pct`, each row's percentage of the `measure` total to one decimal. Intended for small reports."""
    grand_total = F.sum(measure).over(Window.partitionBy())
    return report.withColumn(
        "share_pct", round_scaled(safe_divide(measure, grand_total) * 100, 1)
    )


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Return revenue and revenue share per payment method."""
    return sort_single_partition(
        with_share_of_total(revenue_by(fact, "payment_method"), "revenue"),
        "payment_method",
    )


def revenue_by_channel(fact: DataFrame) -> DataFrame:
    """Return revenue per sales channel."""
    return sort_single_partition(
        revenue_by(fact, "purchase_location"), "purchase_location"
    )


def revenue_by_weekend(fact: DataFrame) -> DataFrame:
    """Return weekday and weekend revenue. Sales with a null date count as weekday sales."""
    return sort_single_partition(
        revenue_by(
            fact.withColumn("day_type", weekend_label("is_weekend")), "day_type"
        ),
        "day_type",
    )


def fill_missing_weekdays(daily_report: DataFrame) -> DataFrame:
    """Pad a `day_of_week` report to all seven days, starting on Monday. Added days have null measures."""
    all_days = labels(daily_report.sparkSession, "day_of_week", DAY_NAMES).withColumns(
        {
            "position": F.array_position(F.lit(list(DAY_NAMES)), F.col("day_of_week")),
            "is_weekend": is_weekend("day_of_week"),
        }
    )
    # With a left join, Spark would push a null check on the join key down to the scan and parse each date twice.
    return sort_single_partition(
        all_days.join(daily_report.coalesce(1), "day_of_week", "full"), "position"
    )


def revenue_by_day_of_week(fact: DataFrame) -> DataFrame:
    """Return revenue per day of the week. Days without sales have null revenue rather than 0."""
    return fill_missing_weekdays(revenue_by(fact, "day_of_week"))


def discount_impact(fact: DataFrame) -> DataFrame:
    """Aggregate average discount percentage, revenue and the count of non-null transaction IDs by category."""
    impact = aggregate_by(
        fact,
        ["category"],
        avg_discount_pct=round_scaled(F.avg("discount") * 100, 1),
        total_revenue=total("revenue"),
        total_transactions=F.count("transaction_id"),
    )
    return sort_single_partition(impact, "category")


def run_summary(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Return a one-row summary of raw and clean row counts, revenue, distinct counts and the date range."""
    metrics = {
        "clean_rows": F.count("*"),
        "total_revenue": total("revenue"),
        "customers": F.count_distinct("customer_id"),
        "products": F.count_distinct("product_name"),
        "cities": F.count_distinct("city"),
        "first_date": F.min("transaction_date").cast("date"),
        "last_date": F.max("transaction_date").cast("date"),
    }
    return fact.agg(*alias_columns(metrics)).select(
        raw.agg(F.count("*")).scalar().alias("raw_rows"), *metrics
    )
