"""Write pages to WARC files with a capture index, and read them back by URL.

Each record is a separate gzip member, so it can be fetched with a single range read. Executors write directly to
the archive location. Failed task attempts may leave orphaned files, but the index only references files from
successful tasks and is the source of truth for the archive's contents.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillbook.llm.documents import SLICE_BYTES, text_or_empty
from tillbook.llm.warc.files import StorageFolder, read_member
from tillbook.llm.warc.index import LINES_PER_BLOCK, Scope, search_index, write_index
from tillbook.llm.warc.records import (
    CorruptRecordError,
    digest,
    format_record,
    parse_record,
)
from tillbook.operators.joins import lookup
from tillbook.operators.shaping import get_shuffle_partitions
from tillbook.storage import exists, join_path, materialize, qualify_path, release

FILE_BYTES = 10**9
DEFAULT_URL = "about:blank"

CAPTURE_SCHEMA = (
    "url string, page_id long, record_id string, refers_to_url string, refers_to_record string, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"

_FILES, _INDEX = "warc", "index"
_ROWS_PER_BATCH = 256
_STRETCH_BYTES = 2**16

# Size of the per-task LRU cache, which avoids refetching a frequently referenced response for every revisit.
_RESPONSE_CACHE_SIZE = 8


def _url_or_default() -> Column:
    return F.coalesce(F.make_valid_utf8("url"), F.lit(DEFAULT_URL)).alias("url")


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` and `payload`, with `original` set to the first page with that payload if it is a revisit."""
    rows = pages.select(
        F.col("page_id").cast("long"),
        _url_or_default(),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    page = F.struct(
        F.isnull("page_id").alias("unnamed"),
        "page_id",
        "url",
        record_id.alias("record_id"),
    )
    duplicates_df = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    joined_df = lookup(
        rows.withColumn("page", page),
        materialize(duplicates_df.drop("pages")),
        ["content"],
    )
    return joined_df.select(
        "page", F.nullif("original", "page").alias("original"), "payload"
    )


def _write_records(rows: DataFrame, uri: str, date: str, file_bytes: int) -> DataFrame:
    """Write each partition to its own WARC files and return the location of every record."""
    schema = _ddl_to_arrow_schema(CAPTURE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        with ExitStack() as stack:
            file = None
            for chunk in chunks:
                captures = []
                for page, original, payload in zip(*chunk.to_pydict().values()):
                    if file is None or file.size >= file_bytes:
                        stack.close()
                        file = stack.enter_context(
                            StorageFolder(uri).create(".warc.gz")
                        )
                    offset, length = file.append(
                        format_record(page, original, payload, date)
                    )
                    captures.append(
                        page | {"file": file.name, "offset": offset, "length": length}
                    )
                    if original:
                        captures[-1] |= {
                            "refers_to_url": original["url"],
                            "refers_to_record": original["record_id"],
                        }
                yield pa.RecordBatch.from_pylist(captures, schema)

    return rows.mapInArrow(write_partition, CAPTURE_SCHEMA)


def _read_response(
    folder: StorageFolder, file: str, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    with folder.open(file) as handle:
        return parse_record(read_member(handle, offset, length))


def _read_record(file: pa.NativeFile, capture: dict, read_response: Callable) -> dict:
    """Read one record and verify its payload digest. For a revisit, the payload is read from its `source`."""
    headers, payload = parse_record(
        read_member(file, capture["offset"], capture["length"])
    )
    original_headers = {}
    if source := capture["source"]:
        original_headers, payload = read_response(**source)
    if digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptRecordError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields["Page-ID"]) if "Page-ID" in fields else None
        for fields in (headers, original_headers)
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }


def _iter_task_records(
    folder: StorageFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the records for a task's captures, reading each batch in file and offset order."""
    read_response = lru_cache(_RESPONSE_CACHE_SIZE)(partial(_read_response, folder))
    for batch in batches:
        sorted_captures = sorted(batch.to_pylist(), key=itemgetter("file", "offset"))
        for name, file_captures in groupby(sorted_captures, itemgetter("file")):
            with folder.open(name) as file:
                yield from (
                    _read_record(file, capture, read_response)
                    for capture in file_captures
                )


def _read_records(captures_df: DataFrame, uri: str) -> DataFrame:
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _iter_task_records(StorageFolder(uri), batches):
            records.append(record)
            buffered_bytes += len(record["payload"])
            if buffered_bytes >= SLICE_BYTES or len(records) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Index entries are much smaller than their records, so spread them over all partitions by file and byte range.
    partitioned_df = captures_df.repartition(
        get_shuffle_partitions(captures_df),
        "file",
        F.floor(F.col("offset") / _STRETCH_BYTES),
    )
    return partitioned_df.select("file", "offset", "length", "source").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


@dataclass(frozen=True)
class WarcArchive:
    """A reader for an archive created by `write_archive`."""

    location: str

    def captures(self, urls_df: DataFrame, scope: Scope = "url") -> DataFrame:
        """Return the index entries (`CAPTURE_SCHEMA`) whose `url_key` matches that of any `url` in `urls_df`.

        Scope "prefix" also matches keys starting with that key, and "domain" matches the host and its subdomains on
        any port. Each capture is returned once, even if several URLs match. Null URLs are treated as `DEFAULT_URL`.
        """
        return search_index(
            urls_df.select(_url_or_default()),
            join_path(self.location, _INDEX),
            CAPTURE_SCHEMA,
            scope,
        )

    def fetch(self, urls_df: DataFrame, scope: Scope = "url") -> DataFrame:
        """Return the records (`RECORD_SCHEMA`) of the captures that match `urls_df`.

        A revisit is returned with the payload of the original response, and that response's page id as `refers_to`.
        """
        captures_df = materialize(self.captures(urls_df, scope))
        referenced_df = self.captures(
            captures_df.select(F.col("refers_to_url").alias("url")).dropna()
        )
        sources_df = referenced_df.groupBy(
            F.col("record_id").alias("refers_to_record")
        ).agg(F.min(F.struct("file", "offset", "length")).alias("source"))
        resolved_df = lookup(captures_df, materialize(sources_df), ["refers_to_record"])
        return _read_records(
            resolved_df,
            qualify_path(urls_df.sparkSession, join_path(self.location, _FILES)),
        )


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> WarcArchive:
    """Write one WARC record per (`page_id`, `url`, `html`) row. `location` must not already contain an archive.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits. Null ids sort last, ties are broken by URL, and duplicate rows produce identical
    records. A null `html` becomes an empty payload and a null URL becomes `DEFAULT_URL`. Payloads are never
    truncated. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    if exists(spark, join_path(location, _INDEX)):
        raise FileExistsError(f"{location} holds an archive already")
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    rows = _with_originals(pages, min_revisit_bytes)
    uri = qualify_path(spark, join_path(location, _FILES))
    captures_df = materialize(
        _write_records(rows, uri, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", file_bytes)
    )
    write_index(
        captures_df,
        join_path(location, _INDEX),
        f"{timestamp:%Y%m%d%H%M%S}",
        lines_per_block,
    )
    release(captures_df)
    return WarcArchive(location)
