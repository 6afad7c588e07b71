"""The current product table: the product sheet with later updates applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.feeds import normalize_missing_values
from tillbook.operators.pricing import (
    UPDATE_ORDER,
    get_latest_products,
    sheet_order_columns,
)
from tillbook.schemas import (
    BOOLEAN,
    PRODUCT,
    PRODUCT_UPDATES,
    column_types,
    build_schema,
)
from tillbook.sinks.tables import KeyedTable
from tillbook.storage import join_path

CATALOG_SCHEMA = build_schema(**column_types(PRODUCT_UPDATES), in_sheet=BOOLEAN)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per product. Sheet entries have a null `changed_at`, so any update overrides them."""
    entry = F.struct(*UPDATE_ORDER, "product_name", "category", "price")
    latest_df = entries.groupBy("product_id").agg(
        F.max(entry).alias("entry"), F.bool_or("in_sheet").alias("in_sheet")
    )
    return latest_df.select("product_id", "entry.*", "in_sheet")


class ProductCatalog:
    """A table with one row per product. The latest entry replaces the whole row, regardless of arrival order."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark,
            join_path(root, "product_catalog"),
            CATALOG_SCHEMA,
            _get_latest_entries,
        )

    def load_sheet(self, products: DataFrame) -> None:
        """Initialize the catalog from the product sheet. An existing catalog is left unchanged."""
        entries = get_latest_products(products, sheet_order_columns(products))
        self.table.upsert(
            0, entries.select(*PRODUCT.names, F.lit(True).alias("in_sheet"))
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert product updates. Stale and duplicate updates have no effect."""
        entries = (
            normalize_missing_values(updates)
            .filter(F.isnotnull("product_id"))
            .withColumn("in_sheet", F.lit(False))
        )
        self.table.upsert(self.table.version() + 1, entries)

    def read(self) -> DataFrame:
        """Return the current products, with the net effect of their updates in the `action` column."""
        action = (
            F.when(F.isnull("changed_at"), "kept")
            .when(F.col("in_sheet"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *PRODUCT.names, "changed_at", action.alias("action")
        )
