"""Source tables for the overview figure and the dashboard pages.

Each page is one long-format table of `(panel, key1, key2, metric, value)`, so a BI tool needs only one source per page.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    ColumnOrName,
    count_true,
    alias_columns,
    explode_structs,
    make_struct,
)
from tillbook.functions.dates import period_label
from tillbook.functions.money import total
from tillbook.operators import reports
from tillbook.operators.ordering import with_position
from tillbook.operators.shaping import (
    aggregate_by,
    aggregate_grouping_sets,
    union_by_name,
    append_null_row,
)
from tillbook.storage import materialize

OVERVIEW_PANELS = {
    "category": ["category"],
    "city": ["city"],
    "payment": ["payment_method"],
    "channel": ["purchase_location"],
    "month": ["period"],
}
REGION_PANELS = {
    "city": ["city"],
    "channel": ["purchase_location"],
    "payment": ["payment_method"],
    "city_channel": ["city", "purchase_location"],
    "city_payment": ["city", "payment_method"],
}
SLICERS = ("period", "category", "city", "purchase_location")

# Target number of (customer, slicer combination) rows per task when counting distinct customers.
BUYERS_PER_TASK = 1_000_000


def _with_period(fact: DataFrame) -> DataFrame:
    return fact.withColumn("period", period_label())


def _format_panel(
    report: DataFrame,
    name: str | Column,
    keys: Sequence[ColumnOrName],
    metrics: Sequence[str],
) -> DataFrame:
    """Unpivot a report into the page schema, filling unused keys with empty strings."""
    key1, key2 = [*keys, F.lit(""), F.lit("")][:2]
    values = (
        make_struct(metric=F.lit(metric), value=F.col(metric).cast("double"))
        for metric in metrics
    )
    return report.select(
        *alias_columns({"panel": F.lit(name), "key1": key1, "key2": key2}),
        explode_structs(values),
    )


def _panel_totals(fact: DataFrame, panels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Aggregate revenue by each panel's one or two keys in a single pass."""

    def key_column(index: int) -> Column:
        key_by_panel = {
            name: keys[index] for name, keys in panels.items() if index < len(keys)
        }
        return F.coalesce(
            *(
                F.when(F.col("grouping") == name, F.col(key))
                for name, key in key_by_panel.items()
            ),
            F.lit(""),
        )

    totals = aggregate_grouping_sets(fact, panels, revenue=total("revenue")).filter(
        "keyed"
    )
    return totals.select(
        *alias_columns(
            {"panel": "grouping", "key1": key_column(0), "key2": key_column(1)}
        ),
        "revenue",
    )


def _revenue_panels(fact: DataFrame, panels: Mapping[str, Sequence[str]]) -> DataFrame:
    return _format_panel(
        _panel_totals(fact, panels), F.col("panel"), ["key1", "key2"], ["revenue"]
    )


def sales_overview(fact: DataFrame, num_products: int = 5) -> DataFrame:
    """Return revenue by category, city, payment method, channel, month and top product, each in chart order."""
    series = _panel_totals(_with_period(fact), OVERVIEW_PANELS).select(
        "panel", F.col("key1").alias("label"), "revenue"
    )
    sort_key = F.when(F.col("panel").isin("category", "city"), F.col("revenue"))
    top_products = reports.top_products(fact, num_products).select(
        *alias_columns(
            {
                "panel": F.lit("product"),
                "label": "product_name",
                "revenue": "total_revenue",
            }
        ),
        "position",
    )
    return union_by_name(
        [with_position(series, [sort_key.desc(), "label"], by=["panel"]), top_products]
    )


def dashboard_revenue(fact: DataFrame) -> DataFrame:
    """Build the revenue page: KPI cards, the monthly trend and revenue by city."""
    return union_by_name(
        [
            _format_panel(
                reports.core_kpis(fact), "cards", [], list(reports.KPI_CARDS)
            ),
            _revenue_panels(
                _with_period(fact), {"month": ["period"], "city": ["city"]}
            ),
        ]
    )


def dashboard_products(fact: DataFrame, num_products: int = 10) -> DataFrame:
    """Build the product page: the top products, and each category's revenue, units and share."""
    top_products = reports.top_products(fact, num_products).withColumnRenamed(
        "total_revenue", "revenue"
    )
    categories = aggregate_by(
        fact, ["category"], revenue=total("revenue"), units_sold=total("quantity")
    )
    categories = reports.with_share_of_total(categories, "revenue")
    return union_by_name(
        [
            _format_panel(
                top_products,
                "top_products",
                ["product_name"],
                ["revenue", "units_sold", "transactions"],
            ),
            _format_panel(
                categories,
                "category",
                ["category"],
                ["revenue", "units_sold", "share_pct"],
            ),
        ]
    )


def dashboard_category_trends(fact: DataFrame) -> DataFrame:
    """Build the category page: monthly revenue by category, and the discount analysis."""
    monthly = reports.revenue_by(fact, "year", "month", "category")
    discounts = reports.discount_impact(fact)
    return union_by_name(
        [
            _format_panel(
                monthly, "month_category", [period_label(), "category"], ["revenue"]
            ),
            _format_panel(
                discounts,
                "discount",
                ["category"],
                ["avg_discount_pct", "total_revenue", "total_transactions"],
            ),
        ]
    )


def dashboard_regions(fact: DataFrame) -> DataFrame:
    """Build the regional page: revenue by city, channel and payment method, and by city crossed with the other two."""
    return _revenue_panels(fact, REGION_PANELS)


def slicer_totals(fact: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Compute KPIs for every subset of the slicers and every combination of their values.

    `grain` is a bit string with a 1 for each active slicer and a 0 for each inactive one.

    A `cube` would shuffle each customer once per subset for an exact distinct count. Instead, sales are
    pre-aggregated per customer at the finest grain, so slicer cardinality bounds even the busiest account.
    Those rows are repartitioned by customer, so all subsets are counted without another large shuffle.
    The partition count is explicit because Spark would size tasks before the rows are exploded per subset.
    """
    sums = {name: total(name) for name in ("revenue", "units_sold", "row_count")}
    sales = _with_period(fact).withColumns(
        {"units_sold": F.col("quantity"), "row_count": F.lit(1)}
    )
    finest_grain = materialize(
        sales.groupBy(*slicers, "customer_id").agg(*alias_columns(sums))
    )
    active_flags = {
        name: F.getbit("subset", F.lit(bit)) == 1
        for bit, name in enumerate(reversed(slicers))
    }

    def explode_subsets(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(slicers) - 1)))
            )
            .filter(
                count_true(
                    is_active & F.isnull(name)
                    for name, is_active in active_flags.items()
                )
                == 0
            )
            .withColumns(
                {
                    name: F.when(is_active, F.col(name))
                    for name, is_active in active_flags.items()
                }
            )
        )

    additive_totals = explode_subsets(
        append_null_row(finest_grain).groupBy(*slicers).agg(*alias_columns(sums))
    )
    parallelism = fact.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, finest_grain.count() * 2 ** len(slicers) // BUYERS_PER_TASK + 1
    )
    distinct_customers = explode_subsets(
        finest_grain.select(*slicers, "customer_id").repartition(
            num_partitions, "customer_id"
        )
    ).distinct()
    customer_counts = distinct_customers.groupBy("subset", *slicers).agg(
        F.count("customer_id").alias("customers")
    )
    grain = F.lpad(F.bin("subset"), len(slicers), "0").alias("grain")
    return (
        union_by_name([additive_totals, customer_counts])
        .groupBy(grain, *slicers)
        .agg(*alias_columns(sums | {"customers": total("customers")}))
    )
