"""Apply audit findings: deduplicate sales and correct their price, category and product name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import explode_structs, make_struct
from tillbook.functions.money import net_revenue, total
from tillbook.functions.text import STANDARD_CATEGORIES, standardize_category
from tillbook.operators.audits import classify_price_issue
from tillbook.operators.joins import lookup
from tillbook.operators.name_matching import match_product_names
from tillbook.operators.pricing import get_latest_products, sheet_order_columns
from tillbook.operators.shaping import repeat_rows, union_by_name
from tillbook.operators.sifting import (
    split_match_candidates,
    split_duplicate_candidates,
)
from tillbook.schemas import FACT, FEED_NAMES
from tillbook.storage import materialize

CORRECTABLE_COLUMNS = ("category", "price", "product_name")
SALE_KEYS = ("transaction_id", "customer_id", "product_id", "transaction_date")


def _source_row_counts(count_fn: Callable[[Column], Column]) -> Column:
    counts = {name: count_fn(F.col("source") == name) for name in FEED_NAMES}
    first_source = F.coalesce(
        *(F.when(row_count > 0, name) for name, row_count in counts.items())
    )
    source_counts = (
        make_struct(
            source=F.lit(name),
            rows=row_count,
            kept=F.when(F.isnull("transaction_id"), row_count).otherwise(
                (first_source == name).cast("long")
            ),
        )
        for name, row_count in counts.items()
    )
    return F.array(*source_counts).alias("reports")


def deduplicate_sales(fact: DataFrame) -> DataFrame:
    """Deduplicate fact rows across sources, replacing `source` with `reports`: total and kept row counts per source.

    One row per sale is kept, from the first feed that contains it. Rows without a transaction id are all kept.
    The fact table is materialised once, and only rows that may share their `SALE_KEYS` are shuffled for comparison.
    """
    columns = [name for name in FACT.names if name != "source"]
    candidates, unique_rows = split_duplicate_candidates(materialize(fact), SALE_KEYS)
    return union_by_name(
        [
            unique_rows.select(
                *columns,
                _source_row_counts(
                    lambda condition: F.when(condition, 1).otherwise(0).cast("long")
                ),
            ),
            materialize(
                candidates.groupBy(*columns).agg(_source_row_counts(F.count_if))
            ),
        ]
    )


def apply_corrections(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Correct the output of `deduplicate_sales` and recompute revenue, keeping original values as `<column>_before`.

    The audits run on the distinct values first, so only sales that may need a correction are joined.
    """
    catalog = get_latest_products(products, sheet_order_columns(products)).select(
        "product_id",
        F.col("price").alias("list_price"),
        standardize_category("category").alias("list_category"),
    )
    name_matches = materialize(
        match_product_names(sales, products)
        .select("product_name", "catalog_name")
        .dropna()
    )
    corrections = {
        "category": F.when(
            F.col("list_category").isin(*STANDARD_CATEGORIES), F.col("list_category")
        ),
        "price": F.when(F.isnotnull(classify_price_issue()), F.col("list_price")),
        "product_name": F.col("catalog_name"),
    }
    audit_keys = ["product_id", "category", "price"]
    is_miscategorised = F.isnotnull(corrections["category"]) & ~F.equal_null(
        corrections["category"], "category"
    )
    distinct_values = lookup(
        materialize(sales.select(*audit_keys).distinct()),
        catalog,
        ["product_id"],
        "inner",
    )
    catalog_candidates, remaining = split_match_candidates(
        sales,
        distinct_values.filter(is_miscategorised | F.isnotnull(corrections["price"])),
        audit_keys,
    )
    name_candidates, valid_sales = split_match_candidates(
        remaining, name_matches, ["product_name"]
    )
    candidates = lookup(
        materialize(union_by_name([catalog_candidates, name_candidates])),
        catalog,
        ["product_id"],
    )
    enriched = union_by_name(
        [valid_sales, materialize(lookup(candidates, name_matches, ["product_name"]))]
    )
    return (
        enriched.withColumns(
            {
                f"{name}_before": F.col(name)
                for name in (*CORRECTABLE_COLUMNS, "revenue")
            }
        )
        .withColumns(
            {name: F.coalesce(value, name) for name, value in corrections.items()}
        )
        .withColumn("revenue", net_revenue("price", "quantity", "discount"))
        .drop("list_price", "list_category", "catalog_name")
    )


def _is_changed(name: str) -> Column:
    return ~F.equal_null(name, f"{name}_before")


def get_corrected_rows(corrected: DataFrame) -> DataFrame:
    """Return the retained fact rows, with `revenue_before` and the names of their changed columns as `corrections`."""
    retained = corrected.select("*", F.inline("reports")).filter("kept > 0")
    changed_columns = F.concat_ws(
        ",", *(F.when(_is_changed(name), name) for name in CORRECTABLE_COLUMNS)
    )
    exploded = retained.withColumn("copy", F.explode(F.sequence(F.lit(1), "kept")))
    return exploded.select(
        *FACT.names, "revenue_before", changed_columns.alias("corrections")
    )


def change_log(corrected: DataFrame) -> DataFrame:
    """Return one entry per changed value and per removed row (serialised as JSON), with its revenue impact."""
    revenue_before = F.zeroifnull("revenue_before")
    original_columns = {
        name: f"{name}_before" if name in (*CORRECTABLE_COLUMNS, "revenue") else name
        for name in FACT.names
    }

    def make_entry(
        change_type: str,
        row_count: Column,
        old_value: Column,
        new_value: Column,
        revenue_change: Column,
    ) -> Column:
        values = {
            "value_before": old_value.cast("string"),
            "value_after": new_value.cast("string"),
        }
        return make_struct(
            change=F.lit(change_type),
            **values,
            revenue_change=revenue_change,
            times=row_count,
        )

    removal = make_entry(
        "removed",
        F.col("rows") - F.col("kept"),
        F.to_json(make_struct(**original_columns)),
        F.lit(None),
        -revenue_before,
    )
    changes = (
        make_entry(
            name,
            F.when(_is_changed(name), F.col("kept")),
            F.col(f"{name}_before"),
            F.col(name),
            F.zeroifnull("revenue") - revenue_before if name == "price" else F.lit(0),
        )
        for name in CORRECTABLE_COLUMNS
    )
    entries = corrected.select("*", F.inline("reports")).select(
        "source", *SALE_KEYS, explode_structs([removal, *changes])
    )
    return repeat_rows(entries, "times").drop("times", "repeat")


def compute_revenue_gap(sales: DataFrame, rows: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile revenue as a single `gap` row: original revenue plus logged changes, minus the revenue of `rows`.

    `sales` is the output of `deduplicate_sales`; its original revenue includes the duplicates.
    """
    original_revenue = sales.select("revenue", F.inline("reports")).select(
        F.col("revenue") * F.col("rows")
    )
    amounts = original_revenue.union(log.select("revenue_change")).union(
        rows.select(-F.col("revenue"))
    )
    return amounts.toDF("amount").agg(total("amount").alias("gap"))
