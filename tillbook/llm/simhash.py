"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join of binary tries to find similar pairs.

The join traverses pairs of trie nodes top-down, tracks the Hamming distance between their paths, and prunes a
pair once it exceeds the maximum. Identical fingerprints are deduplicated first, so exact copies add no join work.

A trie of the whole corpus would not fit in one task, so it is partitioned by prefix. Given `distance + 1` disjoint
groups of bits, two matching fingerprints agree on at least one. Using each group in turn as the prefix, only node
pairs with the same prefix need to be traversed, and the resulting subtries are independent. Oversized subtries are
split recursively in the same way, so no match is lost and task size does not grow with the corpus.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.functions.columns import ColumnOrName
from tillbook.llm.arrays import rebatch_by_key
from tillbook.llm.documents import join_decisions_to_docs, map_texts, row_key
from tillbook.operators.components import make_path_compressor, connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.shaping import get_shuffle_partitions, union_by_name
from tillbook.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Target and maximum subtrie sizes. Prefix lengths aim for the target; subtries above the maximum are split again.
USUAL_SUBTRIE, LARGEST_SUBTRIE = 2**8, 2**16

_LEAVES_PER_FOREST = 2**13
_PAIRS_PER_BATCH = 2**16


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of a text's ASCII-lowercased word shingles.

    A text shorter than `shingle_words` is treated as a single shingle. Null texts and texts without words return 0.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(compute_batch, "long", text)


def _build_trie_levels(
    leaves: np.ndarray, is_trie_start: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build tries from sorted leaves. Each level has its nodes' 0- and 1-children (-1 if absent) and leaf counts."""
    levels, is_node_start = [], is_trie_start.copy()
    for shift in reversed(range(FINGERPRINT_BITS)):
        bits = (leaves >> shift & 1).astype(bool)
        first = np.flatnonzero(is_node_start)
        last = np.append(first[1:], len(leaves)) - 1
        is_node_start[1:] |= bits[1:] != bits[:-1]
        child_ids = np.cumsum(is_node_start, dtype=np.int32) - 1
        children = np.stack(
            [
                np.where(bits[first], -1, child_ids[first]),
                np.where(bits[last], child_ids[last], -1),
            ]
        )
        levels.append((children, last - first + 1))
    return levels


def _expand_node_pairs(
    pairs: np.ndarray, children: np.ndarray, leaf_counts: np.ndarray, distance: int
) -> np.ndarray:
    """Expand (left node, right node, mismatch count) pairs into the child pairs that are within `distance`."""
    left, right, mismatches = pairs
    left_children = children.take(left, axis=1)
    right_children = children.take(right, axis=1)
    is_distinct = left != right
    can_mismatch = mismatches < distance
    has_pairs = is_distinct | (leaf_counts.take(left) > 1)
    branches = (
        (0, 0, has_pairs),
        (1, 1, has_pairs),
        (0, 1, can_mismatch),
        (1, 0, can_mismatch & is_distinct),
    )
    child_pairs = []
    for left_bit, right_bit, allowed in branches:
        idx = np.flatnonzero(
            allowed & ((left_children[left_bit] | right_children[right_bit]) >= 0)
        )
        child_pairs.append(
            [
                left_children[left_bit][idx],
                right_children[right_bit][idx],
                mismatches[idx] + (left_bit != right_bit),
            ]
        )
    return np.concatenate(child_pairs, axis=1)


def trie_self_join(
    trie_ids: np.ndarray, fingerprints: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield all pairs of distinct fingerprints in the same trie within Hamming `distance`, as (2, n) arrays.

    Pending node pairs are kept on a stack in bounded batches, so memory use is independent of the number of pairs.
    """
    order = np.lexsort([fingerprints.view(np.uint64), trie_ids])
    leaves = fingerprints[order]
    is_trie_start = np.append(True, np.diff(trie_ids[order]) != 0)
    levels = _build_trie_levels(leaves, is_trie_start)
    roots = np.arange(is_trie_start.sum(), dtype=np.int32)
    stack = [(0, np.stack([roots, roots, np.zeros_like(roots)]))]
    while stack:
        depth, pairs = stack.pop()
        if depth == FINGERPRINT_BITS:
            yield leaves[pairs[:2, pairs[2] > 0]]
            continue
        expanded = _expand_node_pairs(pairs, *levels[depth], distance)
        stack += [
            (depth + 1, expanded[:, i : i + _PAIRS_PER_BATCH])
            for i in range(0, expanded.shape[1], _PAIRS_PER_BATCH)
        ]


def _extend_prefix_masks(
    prefix_mask: int, num_leaves: int, distance: int, is_first_split: bool
) -> list[int]:
    """Return `distance + 1` masks, each extending `prefix_mask` with a disjoint group of bits.

    The first split uses only as many bits as uniformly distributed fingerprints need. Later splits handle dense
    clusters and use all remaining bits.
    """
    free_bits = [
        np.int64(1) << bit
        for bit in range(FINGERPRINT_BITS)
        if not prefix_mask >> bit & 1
    ]
    width = (
        max(1, (num_leaves // USUAL_SUBTRIE).bit_length())
        if is_first_split
        else FINGERPRINT_BITS
    )
    return [
        int(prefix_mask + sum(free_bits[group :: distance + 1][:width]))
        for group in range(distance + 1)
    ]


def _assign_subtries(
    fingerprints_df: DataFrame, distance: int, max_subtrie_size: int
) -> DataFrame:
    """Assign each distinct fingerprint its `subtrie` keys. Fingerprints within `distance` share at least one."""
    pending_df, sizes_by_mask = fingerprints_df.select(
        "fingerprint", F.lit(0).alias("top")
    ), {0: fingerprints_df.count()}
    assigned_dfs = []
    while sizes_by_mask:
        mask_exprs = [
            F.when(
                F.col("top") == mask,
                F.lit(
                    _extend_prefix_masks(mask, size, distance, not assigned_dfs)
                ).cast("array<long>"),
            )
            for mask, size in sizes_by_mask.items()
        ]
        split_df = pending_df.withColumn("top", F.explode(F.coalesce(*mask_exprs)))
        split_df = split_df.withColumn(
            "subtrie", F.xxhash64("top", F.col("fingerprint").bitwiseAND(F.col("top")))
        )
        # A subtrie with at most `distance` free bits cannot be split further, but it is tiny anyway.
        splittable_df = split_df.filter(
            FINGERPRINT_BITS - F.bit_count("top") > distance
        )
        oversized_df = materialize(
            splittable_df.groupBy("top", "subtrie")
            .count()
            .filter(F.col("count") > max_subtrie_size)
        )
        sizes_by_mask = dict(oversized_df.groupBy("top").agg(F.max("count")).collect())
        if sizes_by_mask:
            pending_df = materialize(
                lookup(
                    split_df, oversized_df.select("subtrie"), ["subtrie"], "left_semi"
                )
            )
            split_df = lookup(
                split_df, oversized_df.select("subtrie"), ["subtrie"], "left_anti"
            )
        assigned_dfs.append(split_df.select("subtrie", "fingerprint"))
    return union_by_name(assigned_dfs)


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    distance: int = MAX_DISTANCE,
    max_subtrie_size: int = LARGEST_SUBTRIE,
    reduce: Callable = iter,
) -> DataFrame:
    """Return all (`high`, `low`) pairs of distinct fingerprints within Hamming `distance`. Pairs may be duplicated.

    `reduce` can shrink a task's batches of pairs before they leave the Python worker.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            batches, "subtrie", lambda rows: np.ones(len(rows), int), _LEAVES_PER_FOREST
        ):
            for pairs in trie_self_join(
                batch["subtrie"].to_numpy(), batch["fingerprint"].to_numpy(), distance
            ):
                yield pa.record_batch(
                    {"high": pairs.max(axis=0), "low": pairs.min(axis=0)}
                )

    partitioned_df = _assign_subtries(
        fingerprints_df, distance, max_subtrie_size
    ).repartition(get_shuffle_partitions(fingerprints_df), "subtrie")
    sorted_df = partitioned_df.distinct().sortWithinPartitions("subtrie")
    return sorted_df.mapInArrow(
        lambda batches: reduce(join_partition(batches)), "high long, low long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(row_key(docs), simhash("text", shingle_words).alias("fingerprint"))
    )


def _find_group_representatives(fingerprints_df: DataFrame, distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its group's `first` row key, ordered by id (nulls last), then digest."""
    rank = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    edges_df = find_hamming_pairs(distinct_df, distance, reduce=make_path_compressor())
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    members_df = roots_df.union(roots_df.select("root", "root").distinct())
    min_ranks_df = materialize(
        members_df.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("rank").alias("best"))
    )
    grouped_df = distinct_df.join(
        lookup(members_df, min_ranks_df, ["root"]), "fingerprint", "left"
    )
    return grouped_df.select(
        "fingerprint", F.coalesce("best", "rank")["row_key"].alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Texts are never truncated.
    Duplicate rows are preserved. Rows with a null id are still grouped; `component_id` is null only if every id in
    the group is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = _compute_fingerprints(
        docs.select("doc_id", "text"), shingle_words
    )
    grouped_df = lookup(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, distance),
        ["fingerprint"],
    )
    return grouped_df.select(
        "row_key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, breaking ties by row digest."""
    representatives_df = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), distance
    )
    return join_decisions_to_docs(
        docs, representatives_df.select(F.col("first").alias("row_key")).distinct()
    ).select("doc.*")
