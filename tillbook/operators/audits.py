"""Data quality audits that validate the assumptions behind the cleaning rules and reconcile the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    all_not_null,
    count_true,
    alias_columns,
    explode_structs,
    make_struct,
)
from tillbook.functions.dates import is_day_month_swappable, period_label
from tillbook.functions.money import net_revenue, total
from tillbook.functions.text import STANDARD_CATEGORIES, standardize_category
from tillbook.operators.cleaning import (
    CALENDAR_COLUMNS,
    STATUS_FAILED,
    STATUS_SUCCESSFUL,
    clean_transactions,
    has_status,
    filter_successful_payments,
    repair_sales,
    filter_valid_sales,
)
from tillbook.operators.feeds import (
    deduplicate_with_counts,
    drop_exact_duplicates,
    normalize_missing_values,
)
from tillbook.operators.joins import as_of_join, lookup
from tillbook.operators.pricing import (
    get_latest_products,
    get_list_prices,
    sheet_order_columns,
)
from tillbook.operators.shaping import (
    aggregate_by,
    aggregate_grouping_sets,
    labels,
    union_by_name,
)
from tillbook.schemas import FEED_NAMES
from tillbook.storage import materialize

REPORT_KEYS = {
    "category": ["category"],
    "city": ["city"],
    "product_name": ["product_name"],
    "payment_method": ["payment_method"],
    "purchase_location": ["purchase_location"],
    "customer_id": ["customer_id"],
    "month": ["year", "month"],
}

UNMASKED_TEXT_COLUMNS = (
    "customer_name",
    "product_name",
    "category",
    "payment_method",
    "purchase_location",
    "city",
)
CONTACT_PATTERNS = {"email": r"\p{Alnum}@\p{Alnum}", "phone": r"\d{10}"}


def find_failed_payment_retries(raw: DataFrame) -> DataFrame:
    """Return each source's transactions with a failed payment, flagging those with an earlier or later success."""
    attempts = raw.filter(
        F.isnotnull("transaction_id")
        & F.col("payment_status").isin(STATUS_FAILED, STATUS_SUCCESSFUL)
    )
    return (
        attempts.groupBy("source", "transaction_id")
        .agg(
            F.count_if(has_status(STATUS_FAILED)).alias("failed_rows"),
            F.count_if(has_status(STATUS_SUCCESSFUL)).alias("successful_rows"),
            F.bool_or(has_status(STATUS_SUCCESSFUL)).alias("recovered"),
            F.count_distinct("payment_method").alias("methods_tried"),
        )
        .filter(F.col("failed_rows") > 0)
    )


def match_returns(raw: DataFrame) -> DataFrame:
    """As-of join each successful negative-quantity row to the customer's latest purchase day for that product.

    Cleaning drops these rows as returns. `verdict` indicates whether the units bought that day cover the return.
    """
    join_keys = ["customer_id", "product_id"]
    columns = ["source", "transaction_id", *join_keys, "quantity"]
    negative_rows = filter_successful_payments(raw).filter(F.col("quantity") < 0)
    returns = repair_sales(
        drop_exact_duplicates(negative_rows, [*columns, "transaction_date"])
    )
    returns = returns.select(
        *columns, F.to_date("transaction_date").alias("return_date")
    )
    sales = clean_transactions(raw, keep=[*join_keys, "quantity", "transaction_date"])
    dated_sales = sales.withColumn("sale_date", F.to_date("transaction_date"))
    purchases = materialize(
        aggregate_by(
            dated_sales, [*join_keys, "sale_date"], sold_units=F.sum("quantity")
        )
    )
    verdict = (
        F.when(~all_not_null([*join_keys, "return_date"]), "unknown")
        .when(F.isnull("event"), "no_purchase")
        .when(F.col("quantity") + F.col("event.sold_units") < 0, "excess")
        .otherwise("matched")
    )
    matched = as_of_join(
        materialize(returns), purchases, join_keys, "return_date", ["sale_date"]
    )
    return matched.select(
        *returns.columns,
        "event.sale_date",
        "event.sold_units",
        verdict.alias("verdict"),
    )


def find_cross_source_transactions(raw: DataFrame) -> DataFrame:
    """Return the valid raw rows whose transaction ID appears in more than one source.

    The IDs are found from a narrow projection, so only the few matching sales need full cleaning and comparison.
    """
    sales = filter_valid_sales(raw).filter(F.isnotnull("transaction_id"))
    source_count = count_true(F.bool_or(F.col("source") == name) for name in FEED_NAMES)
    shared_ids = (
        sales.groupBy("transaction_id")
        .agg(source_count.alias("sources"))
        .filter(F.col("sources") > 1)
    )
    return lookup(
        sales,
        materialize(shared_ids.select("transaction_id")),
        ["transaction_id"],
        "left_semi",
    )


def _sale_comparison_columns(fact: DataFrame) -> list[str]:
    """Return the columns used to match duplicate sales, excluding `source` and the date-derived calendar columns."""
    return [name for name in fact.columns if name not in ("source", *CALENDAR_COLUMNS)]


def reconcile_feeds(fact: DataFrame) -> DataFrame:
    """Classify transactions present in both feeds as a `copy` if any row matches in full, otherwise a `conflict`."""
    feed_filters = {
        number: F.col("source") == name
        for number, name in enumerate(FEED_NAMES, start=1)
    }
    measures = {
        f"rows_{number}": F.count_if(in_feed)
        for number, in_feed in feed_filters.items()
    }
    measures |= {
        f"revenue_{number}": total(F.when(in_feed, F.col("revenue")))
        for number, in_feed in feed_filters.items()
    }
    in_both_feeds = (F.col("rows_1") > 0) & (F.col("rows_2") > 0)
    sales = (
        fact.filter(F.isnotnull("transaction_id"))
        .groupBy(*_sale_comparison_columns(fact))
        .agg(*alias_columns(measures))
    )
    verdict = F.when(F.bool_or(in_both_feeds), "copy").otherwise("conflict")
    transactions = sales.groupBy("transaction_id").agg(
        *(F.sum(name).alias(name) for name in measures), verdict.alias("verdict")
    )
    return transactions.filter(in_both_feeds)


def summarize_double_counted_sales(fact: DataFrame) -> DataFrame:
    """Summarize, per month, the rows and revenue of sales duplicated across feeds or by formatting differences."""
    sales = deduplicate_with_counts(
        fact.select(*_sale_comparison_columns(fact)),
        keep=["transaction_id", "transaction_date", "revenue"],
    )
    period = F.coalesce(
        period_label(F.year("transaction_date"), F.month("transaction_date")),
        F.lit("undated"),
    )
    copies = F.col("copies")
    duplicate_count = F.when(F.isnotnull("transaction_id") & (copies > 1), copies - 1)
    return sales.groupBy(period.alias("period")).agg(
        total(copies).alias("row_count"),
        total(F.col("revenue") * copies).alias("revenue"),
        total(duplicate_count).alias("surplus_rows"),
        total(F.col("revenue") * duplicate_count).alias("surplus_revenue"),
    )


def audit_catalog(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's catalog entries with its sales to expose missing or mismatched data on either side.

    Sales are pre-aggregated to distinct names and prices per product to avoid skew in the join.
    """
    entry_counts = {
        "catalog_rows": F.count("*"),
        "catalog_prices": F.count_distinct("price"),
    }
    entries = aggregate_by(
        normalize_missing_values(products), ["product_id"], **entry_counts
    )
    catalog = entries.join(get_list_prices(products), "product_id")
    variants = (
        fact.filter(F.isnotnull("product_id"))
        .groupBy("product_id", "product_name", "price")
        .count()
    )
    return (
        catalog.join(variants, "product_id", "full")
        .groupBy(*catalog.columns)
        .agg(
            total("count").alias("sale_rows"),
            F.count_distinct("product_name").alias("sale_names"),
            total(F.when(F.isnull("price"), F.col("count"))).alias("unpriced_rows"),
            total(F.when(F.col("price") != F.col("list_price"), F.col("count"))).alias(
                "off_list_rows"
            ),
        )
        .fillna(0, list(entry_counts))
    )


def classify_price_issue(factor: int = 5) -> Column:
    """Classify `price` as not positive, or as too high or too low relative to `list_price`; otherwise null."""
    price = F.col("price")
    list_price = F.when(F.col("list_price") > 0, F.col("list_price"))
    issue = F.when(price <= 0, "not_positive").when(
        price >= list_price * factor, "too_high"
    )
    return issue.when(price * factor <= list_price, "too_low")


def find_price_outliers(
    sales: DataFrame, products: DataFrame, factor: int = 5
) -> DataFrame:
    """Return sales whose price is not positive, or differs from a positive list price by at least `factor` times.

    Cleaning keeps these prices. `revenue_gap` is revenue at the sale price minus revenue at the list price.
    """
    price = F.col("price")
    list_price = F.when(F.col("list_price") > 0, F.col("list_price"))
    revenue_gap = net_revenue(price, "quantity", "discount") - net_revenue(
        list_price, "quantity", "discount"
    )
    with_list_prices = lookup(
        sales.filter(F.isnotnull(price)), get_list_prices(products), ["product_id"]
    )
    return (
        with_list_prices.withColumn("issue", classify_price_issue(factor))
        .filter(F.isnotnull("issue"))
        .select(
            "source",
            "transaction_id",
            "product_id",
            "price",
            "list_price",
            "issue",
            revenue_gap.alias("revenue_gap"),
        )
    )


def find_category_mismatches(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize revenue reported under one standard category while the product catalog lists another."""
    catalog = get_latest_products(products, sheet_order_columns(products))
    catalog = catalog.select(
        "product_id", standardize_category("category").alias("listed_category")
    )
    product_sales = aggregate_by(
        fact,
        ["product_id", "category"],
        row_count=F.count("*"),
        revenue=total("revenue"),
    )
    both_standard = F.col("category").isin(*STANDARD_CATEGORIES) & F.col(
        "listed_category"
    ).isin(*STANDARD_CATEGORIES)
    return (
        product_sales.join(catalog, "product_id")
        .filter(both_standard & (F.col("category") != F.col("listed_category")))
        .groupBy("category", "listed_category")
        .agg(
            *alias_columns(
                {
                    "products": F.count("*"),
                    "row_count": F.sum("row_count"),
                    "revenue": F.sum("revenue"),
                }
            )
        )
    )


def reconcile_report_totals(fact: DataFrame) -> DataFrame:
    """For each report dimension, return the reported revenue and the revenue omitted because the key is null."""
    groups = aggregate_grouping_sets(
        fact, REPORT_KEYS, row_count=F.count("*"), revenue=total("revenue")
    )
    has_key = F.col("keyed")
    return (
        union_by_name(
            [groups, labels(fact.sparkSession, "grouping", list(REPORT_KEYS))]
        )
        .groupBy(F.col("grouping").alias("dimension"))
        .agg(
            F.count_if(has_key).alias("group_count"),
            total(F.when(has_key, F.col("revenue"))).alias("reported_revenue"),
            total(F.when(~has_key, F.col("row_count"))).alias("omitted_rows"),
            total(F.when(~has_key, F.col("revenue"))).alias("omitted_revenue"),
            total("revenue").alias("total_revenue"),
        )
    )


def filter_contact_leak_candidates(raw: DataFrame) -> DataFrame:
    """Pre-filter raw rows for `count_contact_leaks`. This is safe because cleaning never adds an `@` or a digit."""
    text = F.concat_ws(" ", *UNMASKED_TEXT_COLUMNS)
    return raw.filter(text.contains("@") | text.rlike(CONTACT_PATTERNS["phone"]))


def count_contact_leaks(cleaned: DataFrame) -> DataFrame:
    """Count rows with an email address or phone number in each unmasked text column, without exposing the values."""
    values = cleaned.unpivot(
        ["source", "customer_id"], list(UNMASKED_TEXT_COLUMNS), "column_name", "value"
    )
    pattern_matches = explode_structs(
        make_struct(kind=F.lit(kind), found=F.col("value").rlike(pattern))
        for kind, pattern in CONTACT_PATTERNS.items()
    )
    return (
        values.select("source", "customer_id", "column_name", pattern_matches)
        .filter("found")
        .groupBy("source", "column_name", "kind")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def flag_suspect_months(fact: DataFrame, low_volume_factor: int = 10) -> DataFrame:
    """Flag signs of bad dates per month: volume far below the median, or sales only on days 1-12 (day/month swap)."""
    dated_sales = fact.withColumn("day", F.to_date("transaction_date"))
    daily = aggregate_by(
        dated_sales, ["day"], row_count=F.count("*"), revenue=total("revenue")
    )
    monthly = daily.groupBy(
        F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(
        total("row_count").alias("row_count"),
        total("revenue").alias("revenue"),
        F.count("*").alias("days_with_sales"),
        total(F.when(is_day_month_swappable("day"), F.col("row_count"))).alias(
            "swappable_rows"
        ),
        (F.max(F.day("day")) <= 12).alias("only_early_days"),
    )
    median_row_count = F.percentile("row_count", 0.5).over(Window.partitionBy())
    return monthly.withColumn(
        "is_thin", F.col("row_count") * low_volume_factor < median_row_count
    )
