"""Clean raw feed rows and build the sales fact table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.functions.dates import date_names, date_parts, is_weekend, normalize_date
from tillbook.functions.money import net_revenue
from tillbook.functions.text import (
    hash_token,
    lower_case,
    standardize_category,
    strip_whitespace,
    title_case,
)
from tillbook.operators.feeds import drop_exact_duplicates
from tillbook.operators.pricing import impute_from_dimension, sheet_order_columns

STATUS_SUCCESSFUL = "successful"
STATUS_FAILED = "failed"

CONTACT_COLUMNS = ("email", "phone")
CALENDAR_COLUMNS = (
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "is_weekend",
)
FEATURE_COLUMNS = ("revenue", *CALENDAR_COLUMNS)

TEXT_RULES: dict[str, Callable[[ColumnOrName], Column]] = {
    "product_name": title_case,
    "purchase_location": lower_case,
    "customer_name": strip_whitespace,
    "city": strip_whitespace,
}
REPAIR_RULES = TEXT_RULES | {
    "transaction_date": normalize_date,
    "category": standardize_category,
}

# Raw inputs of each fact column. Unlisted columns depend only on the raw column of the same name.
RAW_COLUMN_DEPENDENCIES = {
    "price": ("price", "product_id"),
    "revenue": ("price", "product_id", "quantity", "discount"),
    **{f"{name}_masked": (name,) for name in CONTACT_COLUMNS},
    **dict.fromkeys(CALENDAR_COLUMNS, ("transaction_date",)),
}


def required_raw_columns(columns: Sequence[str]) -> list[str]:
    """Return the raw columns needed to compute the given fact columns."""
    return list(
        dict.fromkeys(
            raw_name
            for name in columns
            for raw_name in RAW_COLUMN_DEPENDENCIES.get(name, (name,))
        )
    )


def has_status(status: str = STATUS_SUCCESSFUL) -> Column:
    """True if the payment status equals `status`, including case and whitespace."""
    return F.col("payment_status") == status


def has_positive_quantity() -> Column:
    """True for a quantity above 0, but not for NaN, which Spark orders above every number."""
    return (F.col("quantity") > 0) & ~F.isnan("quantity")


def has_valid_discount(lower: float = 0, upper: float = 1) -> Column:
    """True for a discount from `lower` to `upper` inclusive."""
    return F.col("discount").between(lower, upper)


def has_invalid_discount(lower: float = 0, upper: float = 1) -> Column:
    """True for a discount that is present but out of range."""
    return ~has_valid_discount(lower, upper) & ~F.isnan("discount")


def violates_rule(rule: Column) -> Column:
    """True where `rule` evaluates to false or null."""
    return ~F.coalesce(rule, F.lit(False))


def filter_successful_payments(
    df: DataFrame, status: str = STATUS_SUCCESSFUL
) -> DataFrame:
    """Keep rows whose payment status is exactly `status`; failed attempts are not sales."""
    return df.filter(has_status(status))


def filter_positive_quantity(df: DataFrame) -> DataFrame:
    """Drop missing, zero and negative quantities; returns are not netted off."""
    return df.filter(has_positive_quantity())


def filter_valid_discount(
    df: DataFrame, lower: float = 0, upper: float = 1
) -> DataFrame:
    """Keep discounts from `lower` to `upper` inclusive; rows with a missing discount are dropped."""
    return df.filter(has_valid_discount(lower, upper))


def find_invalid_discounts(
    df: DataFrame, lower: float = 0, upper: float = 1
) -> DataFrame:
    """Return the rows whose discount is present but out of range."""
    return df.filter(has_invalid_discount(lower, upper))


def filter_valid_sales(raw: DataFrame) -> DataFrame:
    """Keep the raw rows that pass the status, quantity and discount rules."""
    return filter_valid_discount(
        filter_positive_quantity(filter_successful_payments(raw))
    )


def mask_pii(df: DataFrame, columns: Sequence[str] = CONTACT_COLUMNS) -> DataFrame:
    """Replace each contact column with a hashed `<column>_masked` column."""
    if not columns:
        return df
    return df.withColumns(
        {f"{name}_masked": hash_token(name) for name in columns}
    ).drop(*columns)


def repair_sales(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Impute prices, parse dates, standardise categories and text, and mask PII. No rows are dropped.

    `sales` may contain any subset of the raw columns; only the rules for those columns are applied.
    """
    input_columns = sales.columns
    if products is not None and "price" in input_columns:
        sales = impute_from_dimension(
            sales, products, order_by=sheet_order_columns(products)
        )
    repaired = sales.withColumns(
        {
            name: rule(name)
            for name, rule in REPAIR_RULES.items()
            if name in input_columns
        }
    )
    return mask_pii(
        repaired, [name for name in CONTACT_COLUMNS if name in input_columns]
    )


def clean_transactions(
    raw: DataFrame,
    products: DataFrame | None = None,
    keep: Sequence[str] | None = None,
    sift: bool = False,
) -> DataFrame:
    """Validate, deduplicate, standardise and pseudonymise sales. Prices are imputed only if `products` is given.

    Deduplication compares the raw values and the source, before any repair: a sale that both systems
    report, or that was re-entered with another spelling, appears twice. Duplicates pass or fail validation
    together, so the filters run first, at the scan. `keep` selects the raw columns to retain,
    and `sift` is passed to `drop_exact_duplicates`.
    """
    return repair_sales(
        drop_exact_duplicates(filter_valid_sales(raw), keep, sift), products
    )


def add_features(
    sales: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add net revenue and the calendar columns, limited to those listed in `columns`."""
    features = {}
    if "revenue" in columns:
        features["revenue"] = net_revenue("price", "quantity", "discount")
    if any(name in columns for name in CALENDAR_COLUMNS):
        features |= date_parts("transaction_date") | date_names("transaction_date")
        features["is_weekend"] = is_weekend(features["day_of_week"])
    return sales.withColumns(
        {name: features[name] for name in FEATURE_COLUMNS if name in columns}
    )


def sales_fact(
    raw: DataFrame,
    products: DataFrame | None,
    columns: Sequence[str] | None = None,
    sift: bool = False,
) -> DataFrame:
    """Build the fact table used by every report: one row per clean sale, with revenue and calendar features.

    Spark cannot prune columns through a whole-row distinct. Passing the `columns` that a report needs
    gives the same rows from a much narrower shuffle. Jobs that need every column can set `sift` instead,
    to shuffle only the duplicate candidates.
    """
    if not columns:
        return add_features(clean_transactions(raw, products, sift=sift))
    return add_features(
        clean_transactions(raw, products, required_raw_columns(columns), sift), columns
    ).select(*columns)
