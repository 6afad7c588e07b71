"""Resolve list prices from the product sheet and use them to impute missing prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import net_revenue, total
from tillbook.operators.feeds import normalize_missing_values
from tillbook.operators.joins import as_of_join, is_broadcastable, lookup, salted_join
from tillbook.operators.shaping import get_latest_per_key
from tillbook.storage import materialize

SHEET_ORDER = ("workbook_id", "row_no")
UPDATE_ORDER = ("changed_at", "update_id")


def sheet_order_columns(products: DataFrame) -> list[str]:
    """Return the sort columns of a product sheet: the workbook ID, if present, then the row number."""
    return [name for name in SHEET_ORDER if name in products.columns]


def get_latest_products(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest record for each product in a product sheet or a set of updates."""
    return get_latest_per_key(
        normalize_missing_values(entries).filter(F.isnotnull("product_id")),
        ["product_id"],
        order,
    )


def _build_dimension_lookup(
    dimension: DataFrame, key: str, value: str, order_by: Sequence[str]
) -> DataFrame:
    entries = normalize_missing_values(dimension).filter(F.isnotnull(key))
    if order_by:
        resolved_value = F.max_by(
            value, order_by[0] if len(order_by) == 1 else F.struct(*order_by)
        )
    else:
        conflict_error = F.raise_error(
            F.format_string(f"conflicting {value} values for {key} %s", key)
        )
        resolved_value = F.when(F.min(value) != F.max(value), conflict_error).otherwise(
            F.max(value)
        )
    return entries.groupBy(key).agg(resolved_value.alias(f"list_{value}"))


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return each product's `list_price` from its last row in the sheet, even if that price is null."""
    return _build_dimension_lookup(
        products, "product_id", "price", sheet_order_columns(products)
    )


def impute_from_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str = "product_id",
    value: str = "price",
    order_by: Sequence[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Impute nulls in `value` from a dimension table. Unmatched keys stay null, and the row count is preserved.

    Each key uses its last dimension row by `order_by`. Without an order, conflicting values for a key fail the job.

    If the dimension is too large to broadcast, only the rows that need imputation are joined, so most of
    the table is not shuffled. In that case `rows` is materialized first to avoid recomputation,
    unless `is_stored` indicates that it already is.
    """
    lookup_df = _build_dimension_lookup(dimension, key, value, order_by)
    if is_broadcastable(lookup_df):
        joined = rows.join(F.broadcast(lookup_df), key, "left")
    else:
        needs_imputation = F.isnull(value) & F.isnotnull(key)
        materialized = rows if is_stored else materialize(rows)
        enriched = salted_join(materialized.filter(needs_imputation), lookup_df, [key])
        joined = enriched.unionByName(
            materialized.filter(~needs_imputation), allowMissingColumns=True
        )
    return joined.withColumn(value, F.coalesce(value, f"list_{value}")).select(
        *rows.columns
    )


def classify_price_origins(raw_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return each raw row's price after imputation, with a `price_origin` of own, catalog or missing."""
    df = normalize_missing_values(
        raw_df.select("source", "transaction_id", "product_id", "price")
    )
    df = df.withColumn("_own", F.isnotnull("price"))
    imputed = impute_from_dimension(
        df, products, order_by=sheet_order_columns(products)
    )
    origin = (
        F.when(F.col("_own"), "own")
        .when(F.isnotnull("price"), "catalog")
        .otherwise("missing")
    )
    return imputed.withColumn("price_origin", origin).drop("_own")


def prices_as_of(
    arrivals: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the list price in effect at `received_at` for each arrival without a price."""
    unpriced = normalize_missing_values(
        arrivals.select("arrival_id", "product_id", "received_at", "price")
    )
    unpriced = unpriced.filter(F.isnull("price")).drop("price")
    price_changes = normalize_missing_values(
        updates.select("product_id", *UPDATE_ORDER, "price")
    ).distinct()
    matched = as_of_join(
        unpriced, price_changes, ["product_id"], "received_at", UPDATE_ORDER
    )
    list_prices = get_list_prices(products).withColumn("in_sheet", F.lit(True))
    has_update = F.isnotnull("event")
    return lookup(matched, list_prices, ["product_id"]).select(
        "arrival_id",
        "product_id",
        F.when(has_update, F.col("event.price"))
        .otherwise(F.col("list_price"))
        .alias("price"),
        F.when(has_update, "update")
        .when(F.col("in_sheet"), "catalog")
        .otherwise("unknown")
        .alias("price_origin"),
        "event.update_id",
    )


def restate_imputed_prices(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute imputed sales revenue at the old and new price for each product whose list price changed.

    `sales` must be cleaned but not yet imputed. It is pre-aggregated by product, quantity and discount
    before the join, so that a best-selling product does not become a hot key.
    """
    latest_updates = get_latest_products(
        updates.select("product_id", *UPDATE_ORDER, "price"), UPDATE_ORDER
    )
    changed_prices = (
        latest_updates.join(get_list_prices(products), "product_id", "left")
        .select(
            "product_id",
            F.col("list_price").alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(~F.equal_null("old_price", "new_price"))
    )
    unpriced_counts = (
        sales.filter(F.isnull("price"))
        .groupBy("product_id", "quantity", "discount")
        .count()
    )

    def revenue_at(price_column: str) -> Column:
        return total(net_revenue(price_column, "quantity", "discount") * F.col("count"))

    return (
        unpriced_counts.join(changed_prices, "product_id")
        .groupBy("product_id", "old_price", "new_price")
        .agg(
            F.sum("count").alias("row_count"),
            revenue_at("old_price").alias("revenue_before"),
            revenue_at("new_price").alias("revenue_after"),
        )
    )
