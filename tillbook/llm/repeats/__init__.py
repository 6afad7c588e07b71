"""Exact substring deduplication with suffix arrays: remove text that already occurs in an earlier document.

1. Documents are shuffled once into blocks of a few megabytes, which all later steps read.
2. `sharding` routes potentially equal windows to the same shard.
3. In a shard's suffix array, equal windows form an interval whose longest common prefix (LCP) is at least the
   window length. Windows from any document other than the earliest in the interval are duplicates.
4. Very frequent text is salted across several shards. The per-shard first occurrences differ mostly in their
   surrounding text, so a second pass regroups them by longer anchors. Only those whose anchors are still hot are
   then compared window by window.
5. The duplicate spans are shuffled back to their blocks and removed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    find_segment_ids,
    ranges,
    to_byte_buffer,
    to_list_array,
    rebatch_by_key,
)
from tillbook.llm.documents import text_or_empty
from tillbook.llm.repeats.sharding import NO_DOC_ID, Block, Sharding
from tillbook.llm.repeats.suffixes import permuted_lcp_array, suffix_array
from tillbook.llm.winnowing import winnow
from tillbook.operators.shaping import get_shuffle_partitions, union_by_name
from tillbook.storage import materialize

WINDOW_BYTES = 50
BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 2**20
HOT_ANCHOR_THRESHOLD = 2048

_FINDINGS_SCHEMA = (
    "block long, start long, end long, doc_id long, anchor long, passage binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"

# The starts, sizes and anchors of the segments that a shard's unresolved windows are split into.
_Segments = tuple[np.ndarray, np.ndarray, np.ndarray | None]
_Splitter = Callable[[np.ndarray, np.ndarray, int], Iterator[_Segments]]


def _min_doc_id_per_window(
    data: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """For each position, return the smallest document ID among all positions where the same window starts."""
    suffixes = suffix_array(data)
    interval_starts = np.flatnonzero(
        (permuted_lcp_array(data, suffixes) < window)[suffixes]
    )
    min_doc_ids = np.empty_like(doc_ids)
    interval_mins = np.minimum.reduceat(doc_ids[suffixes], interval_starts)
    min_doc_ids[suffixes] = np.repeat(
        interval_mins, np.diff(interval_starts, append=len(data))
    )
    return min_doc_ids


def _build_findings_batch(
    passages: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array | None = None,
    anchors: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build a findings batch, converting spans within the passages at `rows` to block-relative offsets."""
    passage_starts = passages["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "block": passages["block"].take(rows),
            "start": passage_starts + starts,
            "end": passage_starts + ends,
            "doc_id": passages["doc_id"].take(rows),
            "anchor": pa.nulls(len(rows), pa.int64()) if anchors is None else anchors,
            "passage": pa.nulls(len(rows), pa.binary()) if texts is None else texts,
        }
    )


def _passage_bytes(passages: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(passages["passage"]).to_numpy()


def _is_later_duplicate(passages: pa.RecordBatch) -> np.ndarray:
    codes = passages["passage"].dictionary_encode().indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_ids = np.full(len(codes), NO_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end indices of each run of true values. The last value must be false."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def _split_by_longer_anchors(
    data: np.ndarray, undecided: np.ndarray, window: int
) -> Iterator[_Segments]:
    """Yield segments of adjacent unresolved windows that share an anchor five sixths of a window long."""
    starts, ends = _find_true_runs(undecided)
    sizes = ends - starts + window - 1
    offsets = lengths_to_offsets(sizes)
    runs = winnow(data[ranges(starts, sizes)], offsets, window - window // 6, window)
    shifts = (starts - offsets[:-1])[find_segment_ids(offsets, runs.starts)]
    yield runs.starts + shifts, runs.ends - runs.starts + window - 1, runs.fingerprints.view(
        np.int64
    )


def _split_by_window(
    data: np.ndarray, undecided: np.ndarray, window: int
) -> Iterator[_Segments]:
    positions = np.flatnonzero(undecided)
    for starts in np.array_split(positions, len(positions) * window // SHARD_BYTES + 1):
        yield starts, np.full(len(starts), window), None


def _search_shard(
    passages: pa.RecordBatch, window: int, splitter: _Splitter
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, plus unresolved first occurrences that may occur earlier in another shard.

    Unresolved rows have a non-null `passage`. Identical passages are indexed only for the earliest document.
    """
    is_copy = _is_later_duplicate(passages)
    yield _build_findings_batch(
        passages,
        np.flatnonzero(is_copy),
        np.zeros(is_copy.sum(), int),
        _passage_bytes(passages)[is_copy],
    )
    passages = passages.filter(~is_copy)

    data, offsets = to_byte_buffer(passages["passage"])
    lengths = np.diff(offsets)
    is_full_window = np.ones(len(data), bool)
    is_full_window[
        ranges(offsets[1:] - (window - 1), np.full(len(lengths), window - 1))
    ] = False
    doc_ids = np.where(
        is_full_window, np.repeat(passages["doc_id"].to_numpy(), lengths), NO_DOC_ID
    )
    is_duplicate = is_full_window & (
        _min_doc_id_per_window(data, doc_ids, window) < doc_ids
    )
    starts, ends = _find_true_runs(is_duplicate)
    rows = find_segment_ids(offsets, starts)
    yield _build_findings_batch(
        passages, rows, starts - offsets[rows], ends - offsets[rows] + window - 1
    )

    is_unresolved = (
        is_full_window
        & ~is_duplicate
        & np.repeat(np.asarray(passages["split"]), lengths)
    )
    for starts, sizes, anchors in splitter(data, is_unresolved, window):
        rows = find_segment_ids(offsets, starts)
        texts = from_bytes(data[ranges(starts, sizes)], lengths_to_offsets(sizes))
        yield _build_findings_batch(
            passages,
            rows,
            starts - offsets[rows],
            starts - offsets[rows] + sizes,
            texts,
            anchors,
        )


def _search_shards(passages: DataFrame, window: int, splitter: _Splitter) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "group", _passage_bytes, SHARD_BYTES):
            yield from _search_shard(shard, window, splitter)

    # The sort is a total order, so a retried task produces the same shards and the same findings.
    shards = passages.repartition(
        get_shuffle_partitions(passages), "group"
    ).sortWithinPartitions("group", "block", "start")
    return shards.mapInArrow(search_partition, _FINDINGS_SCHEMA)


def _filter_resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.filter(batch["passage"].is_null()) for batch in batches)


def _filter_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.filter(batch["passage"].is_valid()) for batch in batches)


def _find_repeated_spans(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    first_pass = _search_shards(
        sharding.passages(blocks), sharding.window, _split_by_longer_anchors
    )
    # Spark cannot push the Python filters below this shuffle, so both branches reuse the exchange and the search.
    first_pass = first_pass.repartition(
        get_shuffle_partitions(blocks), "block", "start"
    )
    second_pass = _search_shards(
        sharding.regroup(first_pass.mapInArrow(_filter_unresolved, _FINDINGS_SCHEMA)),
        sharding.window,
        _split_by_window,
    )
    # Resolved spans go through the window function as single-row partitions, so the search runs only once.
    is_resolved = F.isnull("passage")
    window_spec = Window.partitionBy(
        "passage", F.when(is_resolved, F.xxhash64("block", "start"))
    )
    is_duplicate = is_resolved | (F.col("doc_id") > F.min("doc_id").over(window_spec))
    duplicates = second_pass.withColumn("repeated", is_duplicate).filter("repeated")
    return union_by_name(
        [first_pass.mapInArrow(_filter_resolved, _FINDINGS_SCHEMA), duplicates]
    ).select("block", "start", "end")


def _cut_out(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document of a block, then remove them from the text."""
    block, spans = Block(rows), spans.sort_by("start")
    starts = spans["start"].to_numpy()
    max_ends = np.maximum.accumulate(spans["end"].to_numpy())
    doc_indices = find_segment_ids(block.offsets, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    doc_starts = block.offsets[doc_indices[is_boundary[:-1]]]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(starts, block.offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(block.offsets),
            "kept": from_bytes(
                kept_bytes,
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
            "removed": to_list_array(removed_spans, span_offsets),
        }
    )


def _assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `block` column added, and the number of blocks.

    Rows are assigned by content hash, so the assignment is the same in every step. If the duplicates of one row
    would overflow a block, rows are assigned by position instead and materialized to keep the assignment stable.
    """
    content_hash = F.xxhash64("doc_id", "text")
    row_size = F.length("text") + 8
    sizes_by_hash = texts.groupBy(content_hash).agg(
        F.sum(row_size).alias("bytes"),
        (F.sum(row_size) - F.max(row_size)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = (
        sizes_by_hash.agg(F.sum("bytes"), F.max("repeated")).fillna(0).first()
    )
    num_blocks = max(
        total_bytes // block_bytes,
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    if max_duplicate_bytes <= block_bytes:
        return (
            texts.withColumn("block", F.pmod(content_hash, F.lit(num_blocks))),
            num_blocks,
        )
    position_hash = F.xxhash64(F.monotonically_increasing_id())
    return (
        materialize(
            texts.withColumn("block", F.pmod(position_hash, F.lit(num_blocks)))
        ),
        num_blocks,
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, `kept` and `removed` for each row. `removed` lists the maximal spans as half-open
    byte ranges in the UTF-8 text. `kept` is binary because a span may end inside a multi-byte character. All windows
    are matched against the original input. Text that occurs more than `crowd` times is salted across several shards.
    Larger blocks suit a very large corpus: they shuffle fewer rows, but need about ten times their size in memory.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with the same ID are never
    deduplicated against each other, and null IDs sort last. Other columns are ignored; empty input produces empty
    output.
    """
    if window < 2:
        raise ValueError("the window must be at least 2 bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    blocks, num_blocks = _assign_blocks(texts, block_bytes)
    spans = _find_repeated_spans(blocks, Sharding(window, num_blocks, crowd))
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_cut_out, _RESULT_SCHEMA)
    )
