"""Batch and streaming jobs that apply incremental deliveries to stored tables.

Each job resumes where it left off when rerun with the same `output`. A stream stops after processing all available
data, unless `every` sets a trigger interval. A nonzero `max_files` limits the files per micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import add_features
from tillbook.operators.pricing import impute_from_dimension
from tillbook.plans.base import job, resolve_output_folder, load_raw_rows_and_products
from tillbook.plans.batch import EXPORTS_DIR, export_and_publish, run_feed_batch
from tillbook.session import run_concurrently
from tillbook.sinks.exports import REPORT_LINES_SCHEMA, read_report_lines
from tillbook.sinks.publishing import Publisher
from tillbook.sinks.tables import BatchTable
from tillbook.sources.tables import read_products, read_table, stream_table, table_path
from tillbook.storage import exists, join_path, short_lived_stages
from tillbook.streaming import monitor
from tillbook.streaming.catalog import ProductCatalog
from tillbook.streaming.intake import WorkbookIngestor
from tillbook.streaming.ledger import (
    CATEGORY_REVENUE,
    CUSTOMER_METRICS,
    MONTHLY_GROWTH,
    SalesLedger,
    IncrementalAggregate,
    compare_growth_reports,
)
from tillbook.streaming.payments import PaymentRecovery
from tillbook.streaming.runner import run_stream, split_by_time


def _bootstrap_ledger(
    spark: SparkSession, folder: str, output: str | None
) -> SalesLedger:
    ledger = SalesLedger(spark, resolve_output_folder(spark, output))
    ledger.merge_first_load(*load_raw_rows_and_products(spark, folder))
    return ledger


def _stream_into_ledger(
    ledger: SalesLedger,
    folder: str,
    every: str | None,
    max_files: int,
    *aggregates: IncrementalAggregate
) -> None:
    """Merge each micro-batch of arrivals into the ledger and refresh the given aggregates."""
    products_df = read_products(ledger.spark, folder)

    def refresh_aggregates() -> None:
        for aggregate in aggregates:
            ledger.refresh(aggregate)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger.merge(batch_df, products_df)
        refresh_aggregates()

    refresh_aggregates()
    run_stream(
        stream_table(ledger.spark, folder, "feed_arrivals", max_files),
        ledger.root,
        "sales",
        process_batch,
        every,
    )


@job
def merge_arrivals_into_fact(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally merge new deliveries into the stored fact table, one batch at a time."""
    arrivals_df = read_table(spark, folder, "feed_arrivals")
    products_df = read_products(spark, folder)
    ledger = _bootstrap_ledger(spark, folder, output)
    for batch_df in split_by_time(arrivals_df, batches):
        ledger.merge(batch_df, products_df)
    return ledger.read()


@job
def refresh_monthly_growth(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored monthly growth report with new deliveries and return the changes made by this run."""
    arrivals_df = read_table(spark, folder, "feed_arrivals")
    products_df = read_products(spark, folder)
    ledger = _bootstrap_ledger(spark, folder, output)
    ledger.refresh(MONTHLY_GROWTH)
    previous_report_df = ledger.table_of(MONTHLY_GROWTH).read()
    ledger.merge(arrivals_df, products_df)
    ledger.refresh(MONTHLY_GROWTH)
    return compare_growth_reports(
        previous_report_df, ledger.table_of(MONTHLY_GROWTH).read()
    )


@job
def upsert_product_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the product sheet into the stored catalog and upsert updates, keeping the latest record per product."""
    products_df = read_products(spark, folder)
    updates_df = read_table(spark, folder, "product_updates")
    catalog = ProductCatalog(spark, resolve_output_folder(spark, output))
    catalog.load_sheet(products_df)
    catalog.apply(updates_df)
    return catalog.read()


def _read_delivery_batches(
    spark: SparkSession, folder: str, table_name: str, time_column: str, batches: int
) -> list[DataFrame]:
    """Read a delivery table and split it into batches by time. Return an empty list if the table is missing."""
    table_exists = exists(spark, table_path(folder, table_name))
    return (
        split_by_time(read_table(spark, folder, table_name), batches, time_column)
        if table_exists
        else []
    )


@job
@short_lived_stages()
def run_delivery_batch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    publish_to: str | None = None,
    publish_raw: bool = True,
    batches: int = 2,
) -> DataFrame:
    """Update the exports and published datasets from a delivery of feed rows and product changes.

    For a new output location, the folder's feeds are first processed by `run_feed_batch`; the audit and raw zone
    reflect that initial load. Subsequent folders need only arrivals or updates. Sales under `state/` store only
    source prices, so every run imputes missing prices from the current catalog, including for historical sales.
    Returns every line of the five reports, alongside its revenue after the initial load.
    """
    root = resolve_output_folder(spark, output)
    state_path = join_path(root, "state")
    exports_path = join_path(root, EXPORTS_DIR)
    ledger = SalesLedger(spark, state_path)
    catalog = ProductCatalog(spark, state_path)
    baseline_table = BatchTable(
        spark, join_path(state_path, "first_reports"), REPORT_LINES_SCHEMA
    )
    if baseline_table.last_batch() < 0:
        raw_df, products_df = load_raw_rows_and_products(spark, folder)
        run_concurrently(
            spark,
            {
                "outputs": partial(
                    run_feed_batch, spark, folder, root, publish_to, publish_raw
                ),
                "ledger": partial(ledger.merge_first_load, raw_df, None),
                "catalog": partial(catalog.load_sheet, products_df),
            },
        )
        baseline_table.append(0, read_report_lines(spark, exports_path))

    for arrivals_df in _read_delivery_batches(
        spark, folder, "feed_arrivals", "received_at", batches
    ):
        ledger.merge(arrivals_df, None)
    for updates_df in _read_delivery_batches(
        spark, folder, "product_updates", "changed_at", batches
    ):
        catalog.apply(updates_df)

    publisher = Publisher(publish_to or join_path(root, "published"))
    _, fact_df = publisher.fact(
        add_features(
            impute_from_dimension(ledger.read(), catalog.read(), is_stored=True)
        )
    )
    export_and_publish(fact_df, root, publisher)
    baseline_df = baseline_table.read().withColumnRenamed("revenue", "revenue_before")
    report_lines_df = read_report_lines(spark, exports_path).join(
        baseline_df, ["report", "label"], "left"
    )
    return report_lines_df.select(
        "report", "label", "revenue_before", "revenue", "segment"
    )


@job
def stream_sales_fact(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Stream arrivals into a stored fact table, with cleaning, deduplication, price imputation and PII masking."""
    ledger = SalesLedger(spark, resolve_output_folder(spark, output))
    _stream_into_ledger(ledger, folder, every, max_files)
    return ledger.read()


@job
def stream_category_revenue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Incrementally update monthly revenue by category as rows arrive."""
    ledger = SalesLedger(spark, resolve_output_folder(spark, output))
    _stream_into_ledger(ledger, folder, every, max_files, CATEGORY_REVENUE)
    return ledger.table_of(CATEGORY_REVENUE).read()


@job
def stream_customer_metrics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Incrementally update each customer's last purchase, frequency and spend, starting from the initial load."""
    ledger = _bootstrap_ledger(spark, folder, output)
    _stream_into_ledger(ledger, folder, every, max_files, CUSTOMER_METRICS)
    return ledger.table_of(CUSTOMER_METRICS).read()


@job
def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Incrementally update hourly counts of defective and late-arriving rows per source."""
    root = resolve_output_folder(spark, output)
    defect_table = monitor.get_defect_table(spark, root)
    hourly_defects_df = monitor.hourly_defects(
        stream_table(spark, folder, "feed_arrivals", max_files)
    )
    run_stream(
        hourly_defects_df,
        root,
        "defects",
        lambda batch_df, batch_id: defect_table.upsert(batch_id, batch_df),
        every,
        "update",
    )
    return defect_table.read()


@job
def stream_payment_recovery(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Match each incoming failed payment to a successful retry within a day; unmatched failures are lost sales."""
    root = resolve_output_folder(spark, output)
    recovery = PaymentRecovery(spark, root)
    run_stream(
        stream_table(spark, folder, "feed_arrivals", max_files),
        root,
        "payments",
        recovery.apply,
        every,
    )
    return recovery.read()


@job
def stream_workbook_intake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> DataFrame:
    """Ingest workbooks into a raw table as they are uploaded, quarantining invalid files."""
    root = resolve_output_folder(spark, output)
    ingestor = WorkbookIngestor(spark, root)
    run_stream(
        stream_table(spark, folder, "workbooks", max_files),
        root,
        "workbooks",
        ingestor.apply,
        every,
    )
    return ingestor.read()
