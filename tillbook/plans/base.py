"""What the jobs share: their registration, their inputs and their output location."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import cleaning
from tillbook.operators.feeds import union_sources
from tillbook.operators.shaping import cast_money_to_double
from tillbook.schemas import FACT, FEED_NAMES, PRODUCT_SHEET_NAME
from tillbook.sinks.exports import FACT_TABLE, read_fact
from tillbook.sources.tables import read_feeds, read_tables, table_path
from tillbook.storage import exists, join_path, create_scratch_folder
from tillbook.streaming.ledger import SalesLedger

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Offer a plan on the command line, and present the exact amounts in its result as doubles."""

    @wraps(plan)
    def presented(*args, **kwargs) -> DataFrame:
        return cast_money_to_double(plan(*args, **kwargs))

    JOBS[plan.__name__] = presented
    return presented


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """The location that the caller named, or else a new scratch folder."""
    return output or create_scratch_folder(spark)


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of both feeds, tagged with their source."""
    return union_sources(read_feeds(spark, folder))


def load_raw_rows_and_products(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """`raw_rows` and the product sheet."""
    tables = read_tables(spark, folder, *FEED_NAMES, PRODUCT_SHEET_NAME)
    products = tables.pop(PRODUCT_SHEET_NAME)
    return union_sources(tables), products


def _read_fact_if_exists(spark: SparkSession, folder: str) -> DataFrame | None:
    """The fact table that an earlier job left in a folder without feeds, if there is one."""
    if exists(spark, table_path(folder, FEED_NAMES[0])):
        return None
    ledger = SalesLedger(spark, folder)
    if ledger.table.last_batch() >= 0:
        return ledger.read()
    return (
        read_fact(spark, folder)
        if exists(spark, join_path(folder, FACT_TABLE))
        else None
    )


def load_fact(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of the sales fact, or all.

    They are cleaned from the folder's feeds or, if the folder is the output of a job that stores a fact table,
    simply read. The product sheet is opened only for columns that depend on prices.
    """
    wanted = list(dict.fromkeys(columns))
    if (stored := _read_fact_if_exists(spark, folder)) is not None:
        return stored.select(*(wanted or FACT.names))
    if wanted and "price" not in cleaning.required_raw_columns(wanted):
        return cleaning.sales_fact(raw_rows(spark, folder), None, wanted)
    return cleaning.sales_fact(*load_raw_rows_and_products(spark, folder), wanted)


def load_sales_with_duplicates(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Cleaned columns of the valid sales, for jobs that exact copies cannot affect. This saves a shuffle."""
    if (stored := _read_fact_if_exists(spark, folder)) is not None:
        return stored.select(*columns)
    return cleaning.repair_sales(
        cleaning.filter_valid_sales(raw_rows(spark, folder)).select(
            *cleaning.required_raw_columns(columns)
        )
    )
