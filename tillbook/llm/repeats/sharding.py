"""Partition text into shards so that equal windows are co-located, without shuffling every window.

Equal windows have the same winnowing fingerprint, called their *anchor*. Each block of documents emits its distinct
anchors and receives those that occur more than once in the corpus. Only windows with such an anchor can be
duplicates. They are extracted from the block as passages, with a group key determined by the anchor:

- A rare anchor is grouped by its *home*, a representative chunk of one document that contains it. Consecutive
  anchors in duplicated text share a home, so that text is shuffled as long passages.
- A common anchor gets its own group.
- A hot anchor is salted into several groups, whose first occurrences are compared in a later pass.

Anchors are only used for routing. A hash collision causes extra byte comparisons but does not change the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    find_sorted,
    from_bytes,
    lengths_to_offsets,
    find_segment_ids,
    ranges,
    run_offsets,
    mix64,
    to_byte_buffer,
)
from tillbook.llm.winnowing import winnow

HOME_BYTES = 4096
RARE_ANCHOR_THRESHOLD = 512

# Repetitive text produces long runs with one anchor. Count one occurrence per this many windows.
MAX_RUN_LENGTH = 64

NO_DOC_ID = np.iinfo(np.int64).max

_LOW_32_BITS_MASK = 2**32 - 1
_ANCHOR_ASSIGNMENT_DTYPE = np.dtype(
    [("anchor", "<u8"), ("home", "<u4"), ("occurrences", "<f4")]
)


class Block:
    """A block's documents, concatenated in a deterministic order so that offsets are consistent across steps."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(NO_DOC_ID).to_numpy()
        self.data, self.offsets = to_byte_buffer(self.rows["text"])


@dataclass(frozen=True)
class Sharding:
    """Extracts passages from blocks. Anchors are counted in `buckets` hash buckets and shuffled as packed binaries."""

    window: int
    buckets: int
    crowd: int

    def _anchor_runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each run of windows. An anchor's high 32 bits store its bucket."""
        starts, ends, fingerprints = winnow(
            block.data, block.offsets, max(1, (self.window - 1) // 2), self.window
        )
        anchors = ((fingerprints >> 32) * self.buckets >> 32 << 32) | (
            fingerprints & _LOW_32_BITS_MASK
        )
        num_chunks = (ends - starts - 1) // MAX_RUN_LENGTH + 1
        starts = np.repeat(starts, num_chunks) + MAX_RUN_LENGTH * ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        return (
            starts,
            np.minimum(np.repeat(ends, num_chunks), starts + MAX_RUN_LENGTH),
            np.repeat(anchors, num_chunks),
        )

    def _report(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors with their count and minimum home, packed into one row per bucket."""
        block = Block(rows)
        starts, _, anchors = self._anchor_runs(block)
        doc_indices = find_segment_ids(block.offsets, starts)
        chunk_indices = ((starts - block.offsets[doc_indices]) // HOME_BYTES).astype(
            np.uint64
        )
        homes = (
            mix64(np.arange(len(rows)) + (block.number << 32))[doc_indices]
            + chunk_indices
        ) & _LOW_32_BITS_MASK
        order = np.argsort(anchors)
        anchor_offsets = run_offsets(anchors[order])
        anchors = anchors[order[anchor_offsets[:-1]]]
        homes = np.minimum.reduceat(homes[order], anchor_offsets[:-1])
        bucket_offsets = run_offsets(anchors >> 32)
        return pa.table(
            {
                "bucket": (anchors[bucket_offsets[:-1]] >> 32).astype(np.int64),
                "block": np.full(len(bucket_offsets) - 1, block.number),
                "marks": from_bytes(anchors << 32 | homes, bucket_offsets),
                "counts": from_bytes(
                    np.diff(anchor_offsets).astype(np.uint32), bucket_offsets
                ),
            }
        )

    @staticmethod
    def _answer(anchor_stats: pa.Table) -> pa.Table:
        """Aggregate one bucket and return each block's recurring anchors with their total count and home."""
        buffer, offsets = to_byte_buffer(anchor_stats["marks"])
        packed_anchors = buffer.view(np.uint64)
        counts = to_byte_buffer(anchor_stats["counts"])[0].view(np.uint32)
        order = np.argsort(packed_anchors)
        anchor_offsets = run_offsets(packed_anchors[order] >> 32)
        totals = np.diff(lengths_to_offsets(counts[order])[anchor_offsets])
        recurring = np.flatnonzero(totals > 1)
        sizes = np.diff(anchor_offsets)[recurring]
        source_indices = order[ranges(anchor_offsets[recurring], sizes)]
        assignments = np.empty(len(source_indices), _ANCHOR_ASSIGNMENT_DTYPE)
        assignments["anchor"] = (
            packed_anchors[source_indices] >> 32
            | anchor_stats["bucket"][0].as_py() << 32
        )
        assignments["home"] = np.repeat(
            packed_anchors[order[anchor_offsets[recurring]]] & _LOW_32_BITS_MASK, sizes
        )
        assignments["occurrences"] = np.repeat(totals[recurring], sizes)
        block_order = np.argsort(source_indices)
        block_offsets = np.searchsorted(
            source_indices[block_order], offsets // packed_anchors.itemsize
        )
        result = pa.table(
            {
                "block": anchor_stats["block"],
                "verdicts": from_bytes(assignments[block_order], block_offsets),
            }
        )
        return result.filter(np.diff(block_offsets) > 0)

    def _groups(
        self, assignments: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's group key and whether its anchor is split across groups.

        The number of groups per anchor is capped at the square root of its count, which also bounds the later pass.
        """
        occurrences = assignments["occurrences"]
        num_splits = np.ceil(
            np.minimum(occurrences / self.crowd, np.sqrt(occurrences))
        ).astype(np.uint64)
        salted_keys = mix64(mix64(assignments["anchor"]) + salts % num_splits) | 1 << 63
        is_rare = (occurrences <= RARE_ANCHOR_THRESHOLD) & (num_splits == 1)
        return (
            np.where(is_rare, assignments["home"], salted_keys).view(np.int64),
            num_splits > 1,
        )

    def _cut_passages(self, rows: pa.Table, assignment_rows: pa.Table) -> pa.Table:
        """Extract the text of a block's windows with a recurring anchor, merging adjacent runs in the same group."""
        block = Block(rows)
        assignments = to_byte_buffer(assignment_rows["verdicts"])[0].view(
            _ANCHOR_ASSIGNMENT_DTYPE
        )
        assignments = assignments[np.argsort(assignments["anchor"])]
        starts, ends, anchors = self._anchor_runs(block)
        recurring, indices = find_sorted(
            np.ascontiguousarray(assignments["anchor"]), anchors
        )
        starts, ends = starts[recurring], ends[recurring]
        groups, is_split = self._groups(
            assignments[indices], mix64(starts + (block.number << 32))
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (starts[1:] != ends[:-1])
            | (groups[1:] != groups[:-1])
            | (is_split[1:] != is_split[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        starts, lengths = (
            starts[is_first],
            ends[is_last] - starts[is_first] + self.window - 1,
        )
        return pa.table(
            {
                "group": groups[is_first],
                "split": is_split[is_first],
                "block": np.full(len(starts), block.number),
                "start": starts,
                "doc_id": block.doc_ids[find_segment_ids(block.offsets, starts)],
                "passage": from_bytes(
                    block.data[ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
            }
        )

    def passages(self, blocks: DataFrame) -> DataFrame:
        """Return passages covering every potentially duplicate window, with their `group`, `block` and `start`."""
        anchor_stats = blocks.groupBy("block").applyInArrow(
            lambda rows: self._report(rows),
            "bucket long, block long, marks binary, counts binary",
        )
        assignments = anchor_stats.groupBy("bucket").applyInArrow(
            self._answer, "block long, verdicts binary"
        )
        return (
            blocks.groupBy("block")
            .cogroup(assignments.groupBy("block"))
            .applyInArrow(
                lambda rows, assignment_rows: self._cut_passages(rows, assignment_rows),
                "group long, split boolean, block long, start long, doc_id long, passage binary",
            )
        )

    def regroup(self, passages: DataFrame) -> DataFrame:
        """Assign a `group` to each passage based on its single `anchor`, salting hot anchors as in the first pass."""
        num_splits = F.ceil(F.least(F.count("*") / self.crowd, F.sqrt(F.count("*"))))
        hot_anchors = (
            passages.groupBy("anchor")
            .agg(num_splits.alias("splits"))
            .filter("splits > 1")
        )
        group_key = F.xxhash64("anchor", F.pmod(F.xxhash64("block", "start"), "splits"))
        return passages.join(hot_anchors, "anchor", "left").select(
            group_key.alias("group"),
            F.isnotnull("splits").alias("split"),
            "block",
            "start",
            "doc_id",
            "passage",
        )
