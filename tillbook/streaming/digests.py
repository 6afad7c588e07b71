"""A data-skipping index for deduplicating incoming rows against stored rows without a full scan.

Duplicates share the same day and transaction ID. The index stores row digests sorted by those keys in small
files, along with the min and max ID per file and day. A lookup opens only the files whose ID ranges overlap
the incoming batch, and reads only the Parquet pages for the days in that batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.feeds import DIGEST_COLUMNS
from tillbook.operators.joins import lookup
from tillbook.operators.shaping import union_by_name
from tillbook.schemas import INT, LONG, TEXT, build_schema
from tillbook.sinks.files import writer_for
from tillbook.sinks.tables import BatchTable, TablePart
from tillbook.storage import join_path, literal_path

INDEX_ENTRY_SCHEMA = build_schema(
    day=INT, id=LONG, **dict.fromkeys(DIGEST_COLUMNS, LONG)
)
ID_RANGE_SCHEMA = build_schema(file=TEXT, day=INT, low=LONG, high=LONG)

ENTRIES_PER_FILE = 250_000
ENTRIES_PER_PAGE = 500

# Incoming IDs are bucketed into ranges of at most this width, so a high-volume day needs only a few lookup rows.
_NEARBY_IDS = 1024
_NULL_DAY_SENTINEL = -(2**31)


def _build_index_entries(rows: DataFrame) -> DataFrame:
    day = F.coalesce(
        F.unix_date(F.to_date("transaction_date")), F.lit(_NULL_DAY_SENTINEL)
    )
    return rows.select(
        day.alias("day"), F.zeroifnull("transaction_id").alias("id"), *DIGEST_COLUMNS
    )


def _create_sorted_writer(
    entries: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    sorted_df = entries.repartitionByRange(
        *INDEX_ENTRY_SCHEMA.names
    ).sortWithinPartitions(*INDEX_ENTRY_SCHEMA.names)
    options = {
        "maxRecordsPerFile": ENTRIES_PER_FILE,
        "parquet.page.row.count.limit": ENTRIES_PER_PAGE,
    }
    return writer_for(sorted_df, partition_by).options(**options)


def _compute_id_ranges(entries: DataFrame, by: Column) -> DataFrame:
    return entries.groupBy(by, "day").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )


class DigestIndex:
    """An index over a table with `transaction_date`, `transaction_id` and the `DIGEST_COLUMNS`."""

    def __init__(self, spark: SparkSession, path: str, indexed: BatchTable):
        self.spark, self.indexed = spark, indexed
        self.table = BatchTable(
            spark, path, INDEX_ENTRY_SCHEMA, writer=_create_sorted_writer
        )

    def _catch_up(self) -> None:
        last_indexed = self.table.last_batch()
        latest_batch = self.indexed.last_batch()
        if last_indexed < 0 < latest_batch:
            self.table.append(
                last_indexed := 0, _build_index_entries(self.indexed.read(0, 0))
            )
        if last_indexed < latest_batch:
            self.table.append(
                latest_batch,
                _build_index_entries(self.indexed.read(last_indexed + 1, latest_batch)),
            )

    def _ranges(self, part: TablePart) -> DataFrame:
        """Return the ID ranges of a part's files. They are persisted on first use, in a folder that scans ignore."""
        ranges_table = BatchTable(
            self.spark, join_path(part.folder, "_ranges"), ID_RANGE_SCHEMA
        )
        if ranges_table.last_batch() < 0:
            entries = self.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
                literal_path(part.folder)
            )
            ranges_table.append(
                0,
                _compute_id_ranges(entries, F.col("_metadata.file_name").alias("file")),
            )
        return ranges_table.read().withColumn(
            "file", F.concat_ws("/", F.lit(part.folder), "file")
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the stored digests that match `rows`."""
        self._catch_up()
        incoming_ranges = _compute_id_ranges(
            _build_index_entries(rows), F.expr(f"id div {_NEARBY_IDS} AS nearby")
        )
        stored_ranges = union_by_name(
            map(self._ranges, self.table.parts())
        ).withColumnsRenamed({"low": "first", "high": "last"})
        overlapping_ranges = lookup(
            incoming_ranges, stored_ranges, ["day"], "inner"
        ).filter("first <= high AND low <= last")
        files, days = overlapping_ranges.agg(
            F.collect_set("file"), F.collect_set("day")
        ).first()
        entries = self.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
            *map(literal_path, files)
        )
        return entries.filter(F.col("day").isin(days)).select(*DIGEST_COLUMNS)
