"""Jobs that build warehouse tables from the sales fact and validate them after writing. Reruns overwrite them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning, corrections, star
from tillbook.operators.joins import lookup
from tillbook.plans.base import job, resolve_output_folder, load_raw_rows_and_products
from tillbook.session import run_concurrently
from tillbook.sinks.files import write_parquet
from tillbook.storage import materialize, short_lived_stages


class FailedCheck(ValueError):
    """Raised when stored tables are inconsistent with each other."""


@job
def build_star_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sales fact and its customer, product and calendar dimensions, and return the denormalized sales."""
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    root = resolve_output_folder(spark, output)
    with short_lived_stages():
        fact_df = materialize(
            cleaning.sales_fact(raw_df, products_df, star.INPUT_COLUMNS)
        )
        tables = run_concurrently(
            spark,
            {
                "sales": lambda: write_parquet(
                    star.build_sales_table(fact_df), root, "sales"
                ),
                "customers": lambda: write_parquet(
                    star.build_customer_dimension(fact_df), root, "customers"
                ),
                "products": lambda: write_parquet(
                    star.build_product_dimension(fact_df, products_df), root, "products"
                ),
                "calendar": lambda: write_parquet(
                    star.build_calendar_dimension(fact_df), root, "calendar"
                ),
            },
        )
    sales_df = tables.pop("sales")
    if key_violations := star.find_key_violations(sales_df, tables).collect():
        raise FailedCheck(
            f"the dimensions under {root} do not fit the sales: {key_violations}"
        )
    for dimension_name, join_key in star.DIMENSION_KEYS.items():
        sales_df = lookup(sales_df, tables[dimension_name], [join_key])
    return sales_df.select(
        *(
            "source",
            "transaction_id",
            "customer_id",
            "product_id",
            "sale_date",
            "quantity",
            "revenue",
        ),
        *(
            "customer_name",
            "customer_city",
            "segment",
            "product_name",
            "category",
            "year",
            "month",
            "day_of_week",
        ),
    )


@job
def apply_audit_corrections(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated sales with corrected prices, categories and names, along with a log of every change.

    Prices reported by `price_outliers` are replaced with the list price, categories with the product sheet's
    standardized category, and misspelled names with their match from `match_product_names`. All rules are
    evaluated against the uncorrected sales.
    """
    raw_df, products_df = load_raw_rows_and_products(spark, folder)
    root = resolve_output_folder(spark, output)
    with short_lived_stages():
        sales_df = corrections.deduplicate_sales(
            cleaning.sales_fact(raw_df, products_df, sift=True)
        )
        corrected_df = corrections.apply_corrections(sales_df, products_df)
        stored_sales_df, change_log_df = run_concurrently(
            spark,
            {
                "rows": partial(
                    write_parquet,
                    corrections.get_corrected_rows(corrected_df),
                    root,
                    "corrected_sales",
                ),
                "log": partial(
                    write_parquet,
                    corrections.change_log(corrected_df),
                    root,
                    "change_log",
                ),
            },
        ).values()
        if (
            revenue_gap := corrections.compute_revenue_gap(
                sales_df, stored_sales_df, change_log_df
            )
            .first()
            .gap
        ):
            raise FailedCheck(
                f"the change log under {root} leaves a revenue of {revenue_gap} unexplained"
            )
    return stored_sales_df.select(
        *(
            "source",
            "transaction_id",
            "customer_id",
            "product_id",
            "product_name",
            "category",
            "price",
            "quantity",
        ),
        *("discount", "transaction_date", "revenue_before", "revenue", "corrections"),
    )
