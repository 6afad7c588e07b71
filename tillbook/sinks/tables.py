"""Parquet tables with atomic batch writes, so an interrupted job never leaves a partial update.

Each write attempt goes to a new directory, which is committed only once Spark writes its success marker. Batches
after batch 0 are grouped into nested spans (ranges of batch IDs). Once a span is closed, it is compacted into one
directory and readers skip its children. Reads therefore list a few dozen directories regardless of the batch count.

Files are never modified or deleted, so readers need no locks. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.shaping import union_by_name
from tillbook.sinks.files import SUCCESS_MARKER, PARQUET_CODEC, writer_for
from tillbook.storage import join_path, literal_path, matching_paths

# Number of batches per span at each nesting level.
SPANS = (65_536, 4096, 256, 16)


@dataclass(frozen=True)
class TablePart:
    """A directory containing batches `first` to `last`, inclusive."""

    first: int
    last: int
    folder: str

    @property
    def is_bulk(self) -> bool:
        """Whether this is a span or batch 0.

        Batch 0 usually holds the historical backfill, so it is laid out like a compacted span and never compacted.
        """
        return self.first == 0 or self.first < self.last


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of batches with increasing IDs. `partition_by` applies only to bulk parts."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    merging: bool = True
    writer: Callable[[DataFrame, Sequence[str]], DataFrameWriter] = writer_for

    def _inside(self, directory: str) -> list[TablePart]:
        """List the batches and spans in a directory, committed or not, newest first."""
        parts = []
        for path in matching_paths(self.spark, f"{literal_path(directory)}/batch=*"):
            bounds = path.rpartition("=")[2].split("-")
            parts.append(TablePart(int(bounds[0]), int(bounds[-1]), path))
        return sorted(parts, key=lambda part: -part.last)

    def _completed(self, part: TablePart) -> TablePart | None:
        markers = matching_paths(
            self.spark, f"{literal_path(part.folder)}/attempt=*/{SUCCESS_MARKER}"
        )
        return (
            TablePart(
                part.first, part.last, max(markers).removesuffix(f"/{SUCCESS_MARKER}")
            )
            if markers
            else None
        )

    def parts(
        self, first: int = 0, last: float = inf, parent_dir: str | None = None
    ) -> Iterator[TablePart]:
        """Yield the fewest committed parts that cover a batch range, newest first. Directories are listed lazily."""
        for part in self._inside(parent_dir or self.path):
            if (
                first <= part.first
                and part.last <= last
                and (committed_part := self._completed(part))
            ):
                yield committed_part
            elif first <= part.last and part.first <= last:
                yield from self.parts(first, last, part.folder)

    def last_batch(self, max_batch_id: float = inf) -> int:
        """Return the latest committed batch ID up to `max_batch_id`, or -1 if there is none."""
        return next((part.last for part in self.parts(last=max_batch_id)), -1)

    def read(self, first: int = 0, last: float = inf) -> DataFrame:
        """Read the committed batches in a range, or all of them by default."""
        parts = list(self.parts(first, last))
        if not parts:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self.schema).alias("row"))
                .select("row.*")
            )
        partitioned_parts = [
            part for part in parts if self.partition_by and part.is_bulk
        ]
        scans = [[part] for part in partitioned_parts] + [
            [part for part in parts if part not in partitioned_parts]
        ]
        return union_by_name(
            self.spark.read.schema(self.schema)
            .parquet(*(literal_path(part.folder) for part in scan))
            .to(self.schema)
            for scan in scans
            if scan
        )

    def _write(self, rows: DataFrame, part: TablePart) -> None:
        writer = self.writer(
            rows.to(self.schema), self.partition_by if part.is_bulk else ()
        )
        writer.parquet(
            join_path(part.folder, f"attempt=id{uuid.uuid4().hex}"),
            compression=PARQUET_CODEC,
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed, then compact any closed spans that still need it."""
        parent_dirs = [self.path]
        for span_size in SPANS if batch_id else ():
            span_start = batch_id - (batch_id - 1) % span_size
            parent_dirs.append(
                join_path(
                    parent_dirs[-1], f"batch={span_start}-{span_start + span_size - 1}"
                )
            )
        part = TablePart(
            batch_id, batch_id, join_path(parent_dirs[-1], f"batch={batch_id}")
        )
        if not self._completed(part):
            self._write(rows, part)
        for directory in reversed(parent_dirs[:-1]) if self.merging else ():
            for span in self._inside(directory):
                if span.first < span.last < batch_id and not self._completed(span):
                    self._write(self.read(span.first, span.last), span)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    `combine` reduces all rows for a key to one, and must be commutative and associative.
    An upsert writes only a delta, which reads merge with the latest snapshot. Every
    `snapshot_every` upserts, a new snapshot is written instead, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        self.snapshots = BatchTable(
            spark, join_path(path, "snapshots"), schema, merging=False
        )
        self.changes = BatchTable(
            spark, join_path(path, "changes"), schema, merging=False
        )
        self.combine = combine
        self.snapshot_every = snapshot_every

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max(self.snapshots.last_batch(), self.changes.last_batch())

    def read(self, version: float = inf) -> DataFrame:
        """Read the table as of `version`, or the latest version by default."""
        snapshot_version = self.snapshots.last_batch(version)
        snapshot_df = self.snapshots.read(snapshot_version, snapshot_version)
        if self.changes.last_batch(version) <= snapshot_version:
            return snapshot_df
        return self.combine(
            union_by_name(
                [snapshot_df, self.changes.read(snapshot_version + 1, version)]
            )
        ).to(self.changes.schema)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Merge `rows` into the table as `version`. This is a no-op if the table has already reached that version."""
        snapshot_version = self.snapshots.last_batch()
        delta_versions = [
            part.last for part in self.changes.parts(snapshot_version + 1)
        ]
        if version <= max([snapshot_version, *delta_versions]):
            return
        if snapshot_version >= 0 and len(delta_versions) + 1 < self.snapshot_every:
            self.changes.append(version, self.combine(rows))
        else:
            all_rows = union_by_name(
                [
                    self.snapshots.read(snapshot_version, snapshot_version),
                    self.changes.read(snapshot_version + 1),
                    rows,
                ]
            )
            self.snapshots.append(version, self.combine(all_rows))
