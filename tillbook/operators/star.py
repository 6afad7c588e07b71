"""Star schema for the dashboard: a sales fact table with customer, product and calendar dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import make_struct
from tillbook.functions.dates import SERIAL_EPOCH, midnight_literal
from tillbook.operators.cleaning import CALENDAR_COLUMNS, add_features, repair_sales
from tillbook.operators.pricing import get_latest_products, sheet_order_columns
from tillbook.operators.rfm import rfm_segments
from tillbook.operators.shaping import aggregate_by, union_by_name

SALES_COLUMNS = (
    *(
        "source",
        "transaction_id",
        "customer_id",
        "product_id",
        "price",
        "quantity",
        "discount",
        "revenue",
    ),
    *("city", "purchase_location", "payment_method"),
)
INPUT_COLUMNS = (
    *SALES_COLUMNS,
    "transaction_date",
    "customer_name",
    "product_name",
    "category",
)

# Maps each dimension to its foreign key in the sales table.
DIMENSION_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "calendar": "sale_date",
}


def _latest_non_null(column: str) -> Column:
    """Return the latest non-null value. Null dates count as oldest; ties go to the first value in code point order."""
    age = F.timestamp_diff(
        "MICROSECOND", "transaction_date", midnight_literal(SERIAL_EPOCH)
    )
    return F.min(
        F.when(
            F.isnotnull(column),
            make_struct(undated=F.isnull(age), age=age, value=column),
        )
    )["value"]


def build_sales_table(fact: DataFrame) -> DataFrame:
    """Select each sale's keys, measures and transaction attributes, omitting dimension attributes."""
    return fact.select(*SALES_COLUMNS, F.to_date("transaction_date").alias("sale_date"))


def build_customer_dimension(fact: DataFrame) -> DataFrame:
    """Build the customer dimension with each customer's latest name, latest city and RFM segment."""
    latest = aggregate_by(
        fact,
        ["customer_id"],
        customer_name=_latest_non_null("customer_name"),
        customer_city=_latest_non_null("city"),
    )
    return latest.join(
        rfm_segments(fact).select("customer_id", "segment"), "customer_id"
    )


def build_product_dimension(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold or listed product's name and category from the product sheet, falling back to its latest sales."""
    attributes = ("product_name", "category")
    from_sheet = repair_sales(
        get_latest_products(products, sheet_order_columns(products)).select(
            "product_id", *attributes
        )
    )
    from_sales = aggregate_by(
        fact,
        ["product_id"],
        **{f"sold_{name}": _latest_non_null(name) for name in attributes},
    )
    coalesced_columns = (
        F.coalesce(name, f"sold_{name}").alias(name) for name in attributes
    )
    return from_sheet.join(from_sales, "product_id", "full").select(
        "product_id", *coalesced_columns
    )


def build_calendar_dimension(fact: DataFrame) -> DataFrame:
    """Build the calendar dimension: one row of calendar features per day from the first sale to the last."""
    date_range = fact.agg(
        F.sequence(
            *(F.to_date(agg_func("transaction_date")) for agg_func in (F.min, F.max))
        ).alias("days")
    )
    days = date_range.select(F.explode("days").alias("transaction_date"))
    return add_features(days, CALENDAR_COLUMNS).withColumnRenamed(
        "transaction_date", "sale_date"
    )


def find_key_violations(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count duplicate keys (`repeated_keys`) and orphaned foreign keys (`missing_keys`) for each dimension with any."""

    def count_violations(name: str, key: str) -> DataFrame:
        all_keys = union_by_name(
            [
                sales.select(key),
                dimensions[name].select(key, F.lit(True).alias("listed")),
            ]
        )
        return aggregate_by(all_keys, [key], entries=F.count("listed")).select(
            F.lit(name).alias("dimension"),
            F.count_if(F.col("entries") > 1).alias("repeated_keys"),
            F.count_if(F.col("entries") == 0).alias("missing_keys"),
        )

    return union_by_name(
        count_violations(name, key) for name, key in DIMENSION_KEYS.items()
    ).filter("repeated_keys + missing_keys > 0")
