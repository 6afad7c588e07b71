"""Publish datasets to the `raw/` and `processed/` zones of any Hadoop-compatible file system."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import CONTACT_COLUMNS
from tillbook.operators.shaping import union_by_name
from tillbook.session import run_concurrently
from tillbook.sinks.exports import FACT_EXPORT, deliver_reports
from tillbook.sinks.files import write_csv, write_parquet
from tillbook.storage import join_path, materialize

PUBLISHED_REPORTS = ("rfm_segments", "kpi_revenue_by_category", "kpi_top_products")
WRITERS: dict[str, Callable[[DataFrame, str, str], DataFrame]] = {
    "parquet": write_parquet,
    "csv": write_csv,
}


@dataclass(frozen=True)
class PublishedDataset:
    """A published dataset; `rows` reads the published copy."""

    zone: str
    dataset: str
    path: str
    rows: DataFrame


@dataclass(frozen=True)
class Publisher:
    """Publishes datasets under a base path. Raw data contains unmasked contact details, so it is opt-in."""

    base: str
    include_raw: bool = False
    processed_format: str = "parquet"

    def _publish(
        self, df: DataFrame, zone: str, name: str, file_format: str
    ) -> PublishedDataset:
        zone_path = join_path(self.base, zone)
        return PublishedDataset(
            zone,
            name,
            join_path(zone_path, name),
            WRITERS[file_format](df, zone_path, name),
        )

    def processed(self, df: DataFrame, name: str) -> PublishedDataset:
        """Overwrite a dataset in the processed zone. Raises if it has an unmasked contact column."""
        if pii_columns := [
            column for column in CONTACT_COLUMNS if column in df.columns
        ]:
            raise ValueError(
                f"{name} cannot be published with unmasked {' and '.join(pii_columns)}"
            )
        return self._publish(df, "processed", name, self.processed_format)

    def fact(self, fact: DataFrame) -> tuple[PublishedDataset, DataFrame]:
        """Publish the fact table, and also return a lossless materialized copy to build reports from."""
        if self.processed_format == "parquet":
            published = self.processed(fact, FACT_EXPORT)
            return published, published.rows
        materialized_fact = materialize(fact)
        return self.processed(materialized_fact, FACT_EXPORT), materialized_fact

    def raw_steps(
        self, inputs: Mapping[str, DataFrame]
    ) -> dict[str, Callable[[], PublishedDataset]]:
        """Return a `run_concurrently` step per input that overwrites its raw Parquet copy, if `include_raw` is set."""
        raw_inputs = inputs if self.include_raw else {}
        return {
            f"raw/{name}": partial(self._publish, df, "raw", name, "parquet")
            for name, df in raw_inputs.items()
        }


def manifest(datasets: Iterable[PublishedDataset]) -> DataFrame:
    """Return one row per dataset, with the row count of its published copy."""
    return union_by_name(
        item.rows.select(
            F.lit(item.zone).alias("zone"),
            F.lit(item.dataset).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(item.path).alias("path"),
        )
        for item in datasets
    )


def publish_datasets(
    inputs: Mapping[str, DataFrame], fact: DataFrame, publisher: Publisher
) -> DataFrame:
    """Publish the inputs, the fact table and three reports, and return the `manifest`. Raises if a write fails."""
    spark = fact.sparkSession
    step_results = run_concurrently(
        spark, {"fact": partial(publisher.fact, fact), **publisher.raw_steps(inputs)}
    )
    published_fact, materialized_fact = step_results.pop("fact")
    published_reports = deliver_reports(
        materialized_fact, publisher.processed, PUBLISHED_REPORTS
    )
    return manifest(
        [published_fact, *step_results.values(), *published_reports.values()]
    )
