"""The end-to-end batch pipeline, plus standalone export and publish jobs.

A run writes the following to its output location, overwriting each dataset from a previous run:

    audit/        feed profiles, the cleaning funnel, rejected workbooks, the manifest and the summary
    exports/      the fact table and the five reports as CSV
    published/    raw/ and processed/, unless `publish_to` specifies another location

The fact table is computed once. Downstream outputs are derived from its stored copy, so they are consistent.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning, profiling, reports
from tillbook.operators.extras import EXTRAS_COLUMN, format_extras
from tillbook.operators.feeds import union_sources
from tillbook.plans.base import load_fact, job, resolve_output_folder
from tillbook.schemas import FEED, FEED_NAMES, PRODUCT_SHEET_NAME
from tillbook.session import run_concurrently
from tillbook.sinks import exports, publishing
from tillbook.sinks.files import write_csv, write_parquet
from tillbook.sinks.publishing import PublishedDataset, Publisher
from tillbook.sources import workbooks
from tillbook.sources.tables import conform_tables, read_raw_tables, read_with_extras
from tillbook.storage import join_path, materialize, short_lived_stages

log = logging.getLogger(__name__)

INPUT_TABLES = (*FEED_NAMES, PRODUCT_SHEET_NAME)
EXPORTS_DIR = "exports"


class RejectedWorkbooks(ValueError):
    """Raised in strict mode when any workbook cannot be loaded."""


def export_and_publish(
    fact: DataFrame, root: str, publisher: Publisher
) -> list[PublishedDataset]:
    """Overwrite the CSV exports and published reports for a stored fact table, and return the published datasets."""
    spark = fact.sparkSession
    export_dir = join_path(root, EXPORTS_DIR)

    def write_report(report: DataFrame, name: str) -> PublishedDataset | None:
        steps = {"exported": partial(write_csv, report, export_dir, name)}
        if name in publishing.PUBLISHED_REPORTS:
            steps["published"] = partial(publisher.processed, report, name)
        return run_concurrently(spark, steps).get("published")

    log.info("exporting the fact rows and reports to %s", export_dir)
    report_results = run_concurrently(
        spark,
        {
            "reports": partial(
                exports.deliver_reports,
                fact,
                write_report,
                reused=publishing.PUBLISHED_REPORTS,
            ),
            "fact": partial(exports.write_fact, fact, export_dir),
        },
    )["reports"]
    return [report_results[name] for name in publishing.PUBLISHED_REPORTS]


def process_feeds(
    feeds: Mapping[str, DataFrame],
    products: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    root: str,
    publisher: Publisher,
) -> DataFrame:
    """Profile, clean, export and publish the feeds, and return the run summary. `raw_tables` go to the raw zone."""
    spark = products.sparkSession
    audit_dir = join_path(root, "audit")
    raw = union_sources(feeds)

    def write_quality_metrics() -> None:
        profiles, funnel = profiling.build_profiles_and_funnel(feeds)
        write_parquet(profiles, audit_dir, "feed_profiles")
        write_parquet(funnel, audit_dir, "cleaning_funnel")

    def write_sales_outputs() -> tuple[DataFrame, list[PublishedDataset]]:
        published_fact, fact = publisher.fact(
            cleaning.sales_fact(raw, products, sift=True)
        )
        outputs = run_concurrently(
            spark,
            {
                "reports": partial(export_and_publish, fact, root, publisher),
                "summary": lambda: write_parquet(
                    reports.run_summary(raw, fact), audit_dir, "run_summary"
                ),
            },
        )
        return outputs["summary"], [published_fact, *outputs["reports"]]

    log.info("profiling and cleaning %s into %s", " and ".join(feeds), root)
    raw_steps = publisher.raw_steps(raw_tables)
    with short_lived_stages():
        results = run_concurrently(
            spark,
            {
                "sales": write_sales_outputs,
                "quality": write_quality_metrics,
                **raw_steps,
            },
        )
    summary, published = results["sales"]
    published += [results[step] for step in raw_steps]
    write_parquet(publishing.manifest(published).coalesce(1), audit_dir, "manifest")
    log.info("run complete: %d datasets published", len(published))
    return summary


@job
def run_feed_batch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    publish_to: str | None = None,
    publish_raw: bool = True,
) -> DataFrame:
    """Run the full pipeline on landed feed tables: profile, clean, report, export, publish and summarize."""
    raw_tables = read_raw_tables(spark, folder, INPUT_TABLES)
    feeds = conform_tables(raw_tables)
    products = feeds.pop(PRODUCT_SHEET_NAME)
    root = resolve_output_folder(spark, output)
    publisher = Publisher(publish_to or join_path(root, "published"), publish_raw)
    return process_feeds(feeds, products, raw_tables, root, publisher)


@job
@short_lived_stages()
def run_workbook_batch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    publish_to: str | None = None,
    publish_raw: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on all uploaded workbooks as one batch.

    Workbooks that cannot be loaded are recorded and skipped. With `strict`, they fail the run before any output is written.
    """
    uploads = workbooks.read_uploads(spark, folder)
    parts = materialize(uploads.unpack())
    is_ok = F.col("status") == workbooks.STATUS_OK
    read_count, rejected_count = (
        workbooks.validate(parts).agg(F.count_if(is_ok), F.count_if(~is_ok)).first()
    )
    if rejected_count and strict:
        first_rejected = workbooks.rejected(parts).orderBy("workbook_id").first()
        raise RejectedWorkbooks(
            f"{rejected_count} workbooks cannot be loaded, such as {first_rejected.file_name}: {first_rejected.status}"
        )
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%d workbooks read, %d rejected",
        read_count,
        rejected_count,
    )

    root = resolve_output_folder(spark, output)
    transactions, products, rejected = run_concurrently(
        spark,
        {
            "rows": lambda: materialize(workbooks.transactions(parts)),
            "products": lambda: materialize(workbooks.products(parts)),
            "rejected": lambda: write_parquet(
                workbooks.rejected(parts),
                join_path(root, "audit"),
                "rejected_workbooks",
            ),
        },
    ).values()
    feeds = {
        name: transactions.filter(F.col("source") == name).select(*FEED.names)
        for name in FEED_NAMES
    }
    publisher = Publisher(publish_to or join_path(root, "published"), publish_raw)
    summary = process_feeds(
        feeds, products, {"workbooks": uploads.without(rejected)}, root, publisher
    )
    return summary.selectExpr(
        f"{read_count}L AS workbooks_read",
        f"{rejected_count}L AS workbooks_rejected",
        "*",
    )


@job
def export_fact_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Export the fact table as CSV for the dashboard tool, and return the rows read back from the export.

    With `extra_columns`, additional feed columns are part of the deduplication key and are appended uncleaned.
    """
    if not extra_columns:
        return exports.write_fact(
            load_fact(spark, folder), resolve_output_folder(spark, output)
        )
    raw, products, headers = read_with_extras(spark, folder)
    return exports.write_fact_with_extras(
        cleaning.sales_fact(raw, products),
        resolve_output_folder(spark, output),
        headers,
    )


@job
def carry_extra_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the fact table for uploaded workbooks, including any extra columns in their feed sheets.

    Extra columns are part of the deduplication key and are neither cleaned nor masked. Rejected workbooks are
    recorded and skipped.
    """
    root = resolve_output_folder(spark, output)
    with short_lived_stages():
        parts = materialize(workbooks.read_uploads(spark, folder).unpack())
        write_parquet(workbooks.rejected(parts), root, "rejected_workbooks")
        raw = materialize(
            workbooks.transactions(parts, extras=True).select(
                *FEED.names, "source", EXTRAS_COLUMN
            )
        )
        fact = cleaning.sales_fact(raw, materialize(workbooks.products(parts)))
        stored_fact = exports.write_fact_with_extras(
            fact, root, workbooks.collect_extra_headers(parts)
        )
    display_columns = (
        "source",
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_date",
        "revenue",
    )
    return stored_fact.select(*display_columns, format_extras().alias(EXTRAS_COLUMN))


@job
def export_kpi_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the category, city, product, RFM and growth reports as CSV, and return their control totals."""
    fact = load_fact(spark, folder, *exports.REPORT_INPUT_COLUMNS)
    root = resolve_output_folder(spark, output)
    exports.write_reports(fact, root)
    return exports.describe_reports(spark, root)


@job
def publish_datasets(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    publish_raw: bool = True,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the raw inputs and four processed datasets, and return a manifest of what was published."""
    fact = load_fact(spark, folder)
    raw_tables = read_raw_tables(spark, folder, INPUT_TABLES)
    publisher = Publisher(
        resolve_output_folder(spark, output), publish_raw, file_format
    )
    return publishing.publish_datasets(raw_tables, fact, publisher)
