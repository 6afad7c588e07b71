"""Jobs that validate and ingest uploaded workbooks. The input folder holds a `workbooks` table or XLSX files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.feeds import flatten_date_cell
from tillbook.plans.base import job, resolve_output_folder
from tillbook.schemas import (
    FEED_NAMES,
    PRODUCT_SHEET_NAME,
    WORKBOOK_PRODUCTS,
    WORKBOOK_ROWS,
)
from tillbook.session import run_concurrently
from tillbook.sinks.files import write_parquet
from tillbook.sources import workbooks
from tillbook.storage import materialize, short_lived_stages


def _write_raw_table(
    raw_df: DataFrame, table_name: str, parsed_df: DataFrame, output: str | None
) -> DataFrame:
    """Write a raw table and the rejected workbooks table, and return the stored raw table."""
    root = resolve_output_folder(raw_df.sparkSession, output)
    tables = {table_name: raw_df, "rejected_workbooks": workbooks.rejected(parsed_df)}
    write_tasks = {
        name: partial(write_parquet, df, root, name) for name, df in tables.items()
    }
    return run_concurrently(raw_df.sparkSession, write_tasks)[table_name]


@job
def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each workbook is readable and has the required sheets and columns, with its row counts."""
    return workbooks.validate(
        workbooks.read_uploads(spark, folder).unpack(emit=())
    ).drop("error")


@job
@short_lived_stages()
def ingest_workbook_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the transaction sheets of all valid workbooks as typed raw rows, and record the rejected workbooks."""
    parsed_df = materialize(
        workbooks.read_uploads(spark, folder).unpack(emit=FEED_NAMES)
    )
    transactions_df = flatten_date_cell(workbooks.transactions(parsed_df))
    return _write_raw_table(
        transactions_df.to(WORKBOOK_ROWS), "workbook_transactions", parsed_df, output
    )


@job
@short_lived_stages()
def ingest_workbook_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the product sheets of all valid workbooks, preserving row order, and record the rejected workbooks."""
    parsed_df = materialize(
        workbooks.read_uploads(spark, folder).unpack(emit=[PRODUCT_SHEET_NAME])
    )
    return _write_raw_table(
        workbooks.products(parsed_df).to(WORKBOOK_PRODUCTS),
        "workbook_products",
        parsed_df,
        output,
    )
