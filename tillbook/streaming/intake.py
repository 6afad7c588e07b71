"""Ingest feed rows from workbooks as they are uploaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import alias_columns
from tillbook.operators.cleaning import has_status
from tillbook.operators.feeds import flatten_date_cell
from tillbook.schemas import LONG, TEXT, WORKBOOK_ROWS, build_schema
from tillbook.session import run_concurrently
from tillbook.sinks.tables import BatchTable
from tillbook.sources import workbooks
from tillbook.storage import join_path, materialize

VALIDATION_RESULT_SCHEMA = build_schema(
    workbook_id=LONG, file_name=TEXT, status=TEXT, error=TEXT
)


class WorkbookIngestor:
    """Stores raw workbook rows and the validation result of every upload, including rejected ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = BatchTable(spark, join_path(root, "workbook_rows"), WORKBOOK_ROWS)
        self.verdicts = BatchTable(
            spark, join_path(root, "workbook_verdicts"), VALIDATION_RESULT_SCHEMA
        )

    def apply(self, uploads: DataFrame, batch_id: int) -> None:
        """Parse a batch of uploads once, then append its rows and validation results."""
        parts = materialize(workbooks.unpack(uploads))
        write_tasks = {
            "rows": partial(
                self.rows.append,
                batch_id,
                flatten_date_cell(workbooks.transactions(parts)),
            ),
            "verdicts": partial(
                self.verdicts.append, batch_id, workbooks.validate(parts)
            ),
        }
        run_concurrently(uploads.sparkSession, write_tasks)

    def read(self) -> DataFrame:
        """Return one row per workbook with its validation status, ingested row counts and total units."""
        metrics = {
            "landed_rows": F.count("*"),
            "successful_rows": F.count_if(has_status()),
            "units": F.sum("quantity"),
        }
        metrics_df = (
            self.rows.read().groupBy("workbook_id").agg(*alias_columns(metrics))
        )
        statuses = self.verdicts.read().select("workbook_id", "status")
        return statuses.join(metrics_df, "workbook_id", "left").fillna(0, list(metrics))
