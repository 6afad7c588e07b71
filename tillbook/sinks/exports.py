"""Write and read the fact table and the five CSV reports consumed by the dashboard tool."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import period_label
from tillbook.functions.money import total
from tillbook.operators import reports, rfm
from tillbook.operators.extras import EXTRAS_COLUMN, pack_extras, unpack_extras
from tillbook.operators.ordering import sort_by_measure
from tillbook.operators.shaping import (
    aggregate_grouping_sets,
    apply_report_headers,
    union_by_name,
)
from tillbook.session import Result, run_concurrently
from tillbook.sinks.files import SUCCESS_MARKER, read_csv, write_csv, write_parquet
from tillbook.storage import (
    exists,
    join_path,
    literal_path,
    matching_paths,
    materialize,
    short_lived_stages,
)

FACT_TABLE = "sales_fact"
FACT_EXPORT = "cleaned_retail_data"
FACT_PARTITIONS = ("year", "month")


@dataclass(frozen=True)
class CsvReport:
    """A report definition: the fact table aggregation, the transform that yields its sorted rows, and its headers."""

    aggregate: Callable[[DataFrame], DataFrame]
    arrange: Callable[[DataFrame], DataFrame]
    headers: Mapping[str, str]
    revenue_column: str = "total_revenue"


def _aggregate_revenue_totals(fact: DataFrame) -> DataFrame:
    """Aggregate revenue by category, city and month in one pass. Keys outside a row's grouping set are null."""
    grouping_sets = {
        "category": ["category"],
        "city": ["city"],
        "month": ["year", "month"],
    }
    return aggregate_grouping_sets(fact, grouping_sets, revenue=total("revenue"))


def _single_partition_report(
    build_report: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a report to run on one partition, avoiding a shuffle of the small `_aggregate_revenue_totals` output."""
    return lambda totals: build_report(totals.coalesce(1))


# Report definitions keyed by file name. Names and headers must match what the dashboard tool expects.
CSV_REPORTS = {
    "kpi_revenue_by_category": CsvReport(
        _aggregate_revenue_totals,
        _single_partition_report(reports.revenue_by_category),
        {"category": "Category", "total_revenue": "Total Revenue"},
    ),
    "kpi_revenue_by_city": CsvReport(
        _aggregate_revenue_totals,
        _single_partition_report(reports.revenue_by_city),
        {"city": "City", "total_revenue": "Total Revenue"},
    ),
    "kpi_top_products": CsvReport(
        reports.product_totals,
        lambda totals: sort_by_measure(totals, "total_revenue", "product_name"),
        {
            "product_name": "product_name",
            "total_revenue": "Total_Revenue",
            "units_sold": "Units_Sold",
            "transactions": "Transactions",
        },
    ),
    "rfm_segments": CsvReport(
        rfm.rfm_segments,
        lambda segments: segments.orderBy("customer_id"),
        {
            "customer_id": "customer_id",
            "recency": "Recency",
            "frequency": "Frequency",
            "monetary": "Monetary",
            "r_score": "R_Score",
            "f_score": "F_Score",
            "m_score": "M_Score",
            "rfm_score": "RFM_Score",
            "segment": "Segment",
        },
        revenue_column="monetary",
    ),
    "kpi_mom_growth": CsvReport(
        _aggregate_revenue_totals,
        _single_partition_report(
            lambda totals: reports.with_month_over_month_growth(
                reports.revenue_by_month(totals)
            )
        ),
        {
            "year": "year",
            "month": "month",
            "month_name": "month_name",
            "revenue": "revenue",
            "prev_revenue": "prev_revenue",
            "growth_pct": "MoM_Growth_%",
        },
        revenue_column="revenue",
    ),
}
REPORT_INPUT_COLUMNS = (
    "category",
    "city",
    "year",
    "month",
    "product_name",
    "quantity",
    *rfm.INPUT_COLUMNS,
)
REPORT_LINES_SCHEMA = schemas.build_schema(
    report=schemas.TEXT, label=schemas.TEXT, revenue=schemas.MONEY_TOTAL
)


def write_fact_parquet(fact: DataFrame, root: str) -> DataFrame:
    """Overwrite the Parquet fact table and read it back. Each month gets a partition, as do rows with no date."""
    return write_parquet(fact, root, FACT_TABLE, FACT_PARTITIONS)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by `write_fact_parquet`. Raises if the write did not complete."""
    path = join_path(root, FACT_TABLE)
    if not exists(spark, join_path(path, SUCCESS_MARKER)):
        raise FileNotFoundError(f"{path} is not a completely written fact table")
    sample_partitions = matching_paths(spark, f"{literal_path(path)}/year=*/month=*")[
        :1
    ]
    schema = schemas.widen_schema(
        schemas.FACT,
        (
            spark.read.parquet(literal_path(partition)).schema
            for partition in sample_partitions
        ),
    )
    return spark.read.schema(schema).parquet(literal_path(path)).select(*schema.names)


def write_fact(fact: DataFrame, root: str) -> DataFrame:
    """Overwrite the CSV export of the fact table and read it back."""
    return write_csv(fact, root, FACT_EXPORT)


def write_fact_with_extras(
    fact: DataFrame, root: str, headers: Sequence[str]
) -> DataFrame:
    """Write the CSV export like `write_fact`, expanding `extras` into one column per header."""
    wide_df, extra_columns = unpack_extras(fact, headers)
    written_df = write_csv(
        wide_df, root, FACT_EXPORT, [*fact.drop(EXTRAS_COLUMN).columns, *headers]
    )
    return written_df.select(*schemas.FACT.names, pack_extras(extra_columns))


def deliver_reports(
    fact: DataFrame,
    deliver: Callable[[DataFrame, str], Result],
    names: Collection[str] = tuple(CSV_REPORTS),
    reused: Collection[str] = (),
) -> dict[str, Result]:
    """Call `deliver(df, name)` on each report, sorted and with its output headers, and return the results by name.

    Each aggregate is computed once. It is temporarily materialized if it feeds several reports or one in `reused`.
    """
    spark = fact.sparkSession

    def deliver_report(df: DataFrame, name: str) -> Result:
        return deliver(
            apply_report_headers(
                CSV_REPORTS[name].arrange(df), CSV_REPORTS[name].headers
            ),
            name,
        )

    def deliver_report_group(
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> dict[str, Result]:
        report_names = [
            name for name in names if CSV_REPORTS[name].aggregate is aggregate
        ]
        with short_lived_stages():
            aggregated_df = (
                materialize(aggregate(fact))
                if len(report_names) > 1 or report_names[0] in reused
                else aggregate(fact)
            )
            return run_concurrently(
                spark,
                {
                    name: partial(deliver_report, aggregated_df, name)
                    for name in report_names
                },
            )

    aggregates = {CSV_REPORTS[name].aggregate for name in names}
    group_results = run_concurrently(
        spark,
        {
            aggregate: partial(deliver_report_group, aggregate)
            for aggregate in aggregates
        },
    )
    return {name: group_results[CSV_REPORTS[name].aggregate][name] for name in names}


def write_reports(fact: DataFrame, root: str) -> None:
    """Overwrite all five reports. The fact rows are materialized once, so every report sees the same data."""
    with short_lived_stages():
        deliver_reports(
            materialize(fact.select(*REPORT_INPUT_COLUMNS)),
            lambda report_df, name: write_csv(report_df, root, name),
        )


def _read_report_fields(
    spark: SparkSession, root: str, name: str, header: bool
) -> DataFrame:
    schema = schemas.build_schema(
        **dict.fromkeys(CSV_REPORTS[name].headers, schemas.TEXT)
    )
    return read_csv(spark, root, name, schema, header, by_position=True)


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every row of the written reports as `report`, `label`, `revenue` and, for customer rows, `segment`."""

    def read_lines(name: str, report: CsvReport) -> DataFrame:
        report_df = _read_report_fields(spark, root, name, header=True)
        month_label = period_label(
            F.col("year").cast("int"), F.col("month").cast("int")
        )
        return report_df.select(
            F.lit(name).alias("report"),
            (
                month_label
                if "month" in report.headers
                else F.coalesce(report_df.columns[0], F.lit(""))
            ).alias("label"),
            F.col(report.revenue_column).cast(schemas.MONEY_TOTAL).alias("revenue"),
            *({"segment"} & set(report.headers)),
        )

    return union_by_name(
        read_lines(name, report) for name, report in CSV_REPORTS.items()
    )


def describe_reports(spark: SparkSession, root: str) -> DataFrame:
    """Compute control totals for each written report: header, row count, total revenue and first row's revenue."""

    def read_lines(name: str, report: CsvReport) -> DataFrame:
        report_df = _read_report_fields(spark, root, name, header=False)
        is_header = (
            F.col(report.revenue_column) == report.headers[report.revenue_column]
        )
        row_position = F.struct("_metadata.file_name", F.monotonically_increasing_id())
        return report_df.withColumn("place", row_position).select(
            F.lit(name).alias("report"),
            F.when(is_header, F.concat_ws(",", *report.headers)).alias("header"),
            F.when(
                ~is_header, F.col(report.revenue_column).cast(schemas.MONEY_TOTAL)
            ).alias("amount"),
            F.when(~is_header, F.col("place")).alias("place"),
        )

    report_dfs = run_concurrently(
        spark,
        {
            name: partial(read_lines, name, report)
            for name, report in CSV_REPORTS.items()
        },
    )
    return (
        union_by_name(report_dfs.values())
        .groupBy("report")
        .agg(
            F.max("header").alias("header"),
            F.count("place").alias("row_count"),
            total("amount").alias("revenue_sum"),
            F.min_by("amount", "place").alias("first_revenue"),
        )
    )
