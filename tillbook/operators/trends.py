"""Trend analysis for products, cities and discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_structs, make_struct
from tillbook.functions.money import exact_mean, percent_change, safe_divide, total
from tillbook.operators.ordering import descending_order, top_k_per_group
from tillbook.operators.reports import revenue_by
from tillbook.operators.shaping import aggregate_by, aggregate_grouping_sets
from tillbook.storage import materialize

MONTH_KEYS = ("year", "month")


def product_monthly_growth(fact: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue with its previous month with sales and with the same month a year earlier."""
    product_window = Window.partitionBy("product_name").orderBy("_month_number")
    with_previous = (
        revenue_by(fact, "product_name", "year", "month")
        .withColumn("_month_number", F.col("year") * 12 + F.col("month"))
        .withColumns(
            {
                "prev_revenue": F.lag("revenue").over(product_window),
                "year_ago_revenue": F.max("revenue").over(
                    product_window.rangeBetween(-12, -12)
                ),
            }
        )
    )
    return with_previous.drop("_month_number").withColumns(
        {
            "mom_pct": percent_change("revenue", "prev_revenue", digits=None),
            "yoy_pct": percent_change("revenue", "year_ago_revenue", digits=None),
        }
    )


def growth_drivers(fact: DataFrame) -> DataFrame:
    """Decompose each month's revenue `change` from the previous month with sales into six effects.

    Products sold in both months contribute volume, average price and discount effects. Products sold in only one
    contribute an entry or exit effect, and sales with a null product ID make up the unidentified effect.
    """
    has_revenue = F.isnotnull("revenue")
    metrics = make_struct(
        units=F.sum(F.when(has_revenue, F.col("quantity"))),
        gross=F.sum(F.when(has_revenue, F.col("price") * F.col("quantity"))),
        net=F.sum("revenue"),
    )
    monthly_sales = materialize(
        aggregate_by(
            fact.withColumn("product", F.struct("product_id")),
            [*MONTH_KEYS, "product"],
            sold=metrics,
        )
    )
    month_window = Window.orderBy(*MONTH_KEYS)
    months = (
        monthly_sales.select(*MONTH_KEYS)
        .distinct()
        .withColumns(
            {
                "own": F.when(
                    F.row_number().over(month_window) > 1, F.struct(*MONTH_KEYS)
                ),
                "next": F.lead(F.struct(*MONTH_KEYS)).over(month_window),
            }
        )
    )
    comparison_months = explode_structs(
        make_struct(compared=name, is_own=F.lit(name == "own"))
        for name in ("own", "next")
    )
    period_conditions = {"now": F.col("is_own"), "was": ~F.col("is_own")}
    comparison = aggregate_by(
        monthly_sales.join(F.broadcast(months), list(MONTH_KEYS)).select(
            "product", "sold", comparison_months
        ),
        ["compared", "product"],
        **{
            period: F.max(F.when(condition, F.col("sold")))
            for period, condition in period_conditions.items()
        },
    )

    current = F.col("now")
    previous = F.col("was")
    has_product_id = F.isnotnull("product.product_id")
    change = F.zeroifnull(current.net) - F.zeroifnull(previous.net)
    previous_price = previous.gross / previous.units
    effects = {
        "volume": (current.units - previous.units) * previous_price,
        "price": current.gross - current.units * previous_price,
        "discount": (previous.gross - previous.net) - (current.gross - current.net),
        "entry": F.when(F.isnull(previous.net), change),
        "exit": F.when(F.isnull(current.net), change),
    }
    return comparison.groupBy(
        *(F.col("compared")[name].alias(name) for name in MONTH_KEYS)
    ).agg(
        total(change).alias("change"),
        *(
            total(F.when(has_product_id, effect)).alias(f"{name}_effect")
            for name, effect in effects.items()
        ),
        total(F.when(~has_product_id, change)).alias("unidentified_effect"),
    )


def top_products_by_city(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue in each city, with their share of the city's revenue.

    Each city's total is ranked ahead of its products, so a single aggregation and top-k produce both.
    """
    groupings = {"city": ["city"], "product": ["city", "product_name"]}
    totals = aggregate_grouping_sets(
        fact, groupings, revenue=total("revenue"), units_sold=total("quantity")
    ).filter("keyed")
    is_product = F.col("grouping") == "product"
    top_rows = top_k_per_group(
        totals,
        k + 1,
        [is_product, *descending_order("revenue", "product_name")],
        by=["city"],
    )
    city_revenue = F.max(F.when(~is_product, F.col("revenue"))).over(
        Window.partitionBy("city")
    )
    return (
        top_rows.withColumns(
            {
                "position": F.col("position") - 1,
                "city_share": safe_divide("revenue", city_revenue),
            }
        )
        .filter(is_product)
        .select(
            "city", "position", "product_name", "revenue", "units_sold", "city_share"
        )
    )


def flag_daily_revenue_peaks(
    fact: DataFrame, days: int = 28, factor: int = 2
) -> DataFrame:
    """Return daily revenue per city, flagged where it exceeds `factor` times the average of the preceding `days` days."""
    daily = revenue_by(
        fact.withColumn("sale_date", F.to_date("transaction_date")), "city", "sale_date"
    )
    trailing_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-days, -1)
    )
    trailing_revenue = F.col("_earlier")
    return (
        daily.withColumn(
            "_earlier", F.coalesce(F.sum("revenue").over(trailing_window), F.lit(0))
        )
        .withColumn("baseline", trailing_revenue.cast("double") / days)
        .withColumn(
            "is_peak",
            (trailing_revenue > 0)
            & (F.col("revenue") * days > trailing_revenue * factor),
        )
        .drop("_earlier")
    )


def discount_level_response(fact: DataFrame) -> DataFrame:
    """Average units and revenue per category and whole discount percentage, indexing revenue to undiscounted sales."""
    levels = aggregate_by(
        fact.withColumn("discount_pct", F.rint(F.col("discount") * 100).cast("int")),
        ["category", "discount_pct"],
        row_count=F.count("*"),
        avg_quantity=F.avg("quantity"),
        avg_revenue=exact_mean("revenue"),
    )
    baseline_revenue = F.max(F.when(F.col("discount_pct") == 0, F.col("avg_revenue")))
    return levels.withColumn(
        "revenue_index",
        safe_divide(
            "avg_revenue", baseline_revenue.over(Window.partitionBy("category"))
        ),
    )


def fit_discount_response(fact: DataFrame) -> DataFrame:
    """Fit least-squares regressions of quantity and revenue on discount for each category, in one pass."""
    targets = (
        make_struct(target=F.lit(name), y=F.col(name).cast("double"))
        for name in ("quantity", "revenue")
    )
    observations = fact.select("category", "discount", explode_structs(targets))
    x = F.when(F.isnotnull("y"), F.col("discount"))
    y = F.col("y")
    covariance = F.when(F.min(x) < F.max(x), F.covar_pop(x, y))
    slope = F.try_divide(covariance, F.var_pop(x))
    return aggregate_by(
        observations,
        ["category", "target"],
        row_count=F.count(y),
        intercept=F.avg(y) - slope * F.avg(x),
        slope=slope,
        correlation=F.when(
            F.min(y) < F.max(y),
            F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))),
        ),
    )
