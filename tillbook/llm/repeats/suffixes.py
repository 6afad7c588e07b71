"""Suffix array and permuted longest-common-prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", 2009). The PLCP array is derived from the irreducible LCP values (Kärkkäinen, Manzini and Puglisi,
"Permuted Longest-Common-Prefix Array", 2009).
"""

import numpy as np

from tillbook.llm.arrays import sliding_uint64, lengths_to_offsets, ranges

_EMPTY = -1
_SHORTEST_LOOK, _LONGEST_LOOK = 2**10, 2**15
_LOOKAHEAD_OFFSETS = np.arange(_LONGEST_LOOK)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). A run of equal symbols takes its last one's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _induce_pass(
    queue: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Fill `queue` in one scan, inserting each suffix's predecessor at the head of the predecessor's bucket.

    All slots before the next empty one are final, so they are processed as one vectorized batch.
    """
    position, lookahead = 0, _SHORTEST_LOOK
    while position < len(queue):
        batch = queue[position : position + lookahead]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        position += len(batch)
        lookahead = min(2 * len(batch) + _SHORTEST_LOOK, _LONGEST_LOOK)
        buckets = predecessor_buckets.take(batch)
        sources = (buckets != _EMPTY).nonzero()[0]
        keys = buckets.take(sources).astype(np.int64) << 16 | sources
        keys.sort()
        buckets = keys >> 16
        offsets = _LOOKAHEAD_OFFSETS[: len(keys)]
        # Slots increase across the sorted buckets, so a running maximum assigns consecutive slots within each bucket.
        slots = np.maximum.accumulate(bucket_heads.take(buckets) - offsets) + offsets
        queue[slots] = batch.take(keys & 0xFFFF) - 1
        np.add.at(bucket_heads, buckets, 1)


class _InducedSorter:
    """Induces the order of all suffixes from an ordering of the leftmost S-type (LMS) suffixes."""

    def __init__(
        self, symbols: np.ndarray, is_s_type: np.ndarray, alphabet_size: int
    ) -> None:
        self.symbols = symbols
        counts = np.bincount(2 * symbols + is_s_type, minlength=2 * alphabet_size)
        self.larger_counts = counts[::2]
        self.bucket_ends = np.cumsum(counts)[1::2]
        self.larger_slots = np.repeat(np.tile([True, False], alphabet_size), counts)
        self.larger_before = np.insert(
            (symbols[:-1] + 1) * ~is_s_type[:-1] - 1, 0, _EMPTY
        )
        # S-type suffixes are induced right to left, so their buckets are numbered in reverse.
        self.smaller_before = np.insert(
            (alphabet_size - symbols[:-1]) * is_s_type[:-1] - 1, 0, _EMPTY
        )

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        size = len(self.symbols)
        buckets = self.symbols[lms_suffixes]
        bucket_heads = lengths_to_offsets(
            self.larger_counts + np.bincount(buckets, minlength=len(self.larger_counts))
        )
        lms_slots = (
            np.arange(len(lms_suffixes)) + np.cumsum(self.larger_counts)[buckets]
        )
        forward_queue = np.full(bucket_heads[-1], _EMPTY)
        forward_queue[lms_slots] = lms_suffixes
        _induce_pass(forward_queue, bucket_heads, self.larger_before)

        backward_queue = np.full(size, _EMPTY)
        order = backward_queue[::-1]
        order[self.larger_slots] = np.delete(forward_queue, lms_slots)
        order[0] = size - 1
        _induce_pass(backward_queue, size - self.bucket_ends[::-1], self.smaller_before)
        return order


def _name_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings, so that equal substrings share a rank."""
    is_distinct = lengths[1:] != lengths[:-1]
    if len(tied := np.flatnonzero(~is_distinct)):
        left = ranges(starts[tied], lengths[tied])
        right = left + np.repeat(starts[tied + 1] - starts[tied], lengths[tied])
        is_distinct[tied] = np.logical_or.reduceat(
            symbols[left] != symbols[right], lengths_to_offsets(lengths[tied])[:-1]
        )
    return lengths_to_offsets(is_distinct)


def _induced_sort(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    induce = _InducedSorter(symbols, is_s_type, alphabet_size)

    substring_order = induce(lms_positions[np.argsort(symbols[lms_positions])])
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order.compress(is_lms[substring_order])
    ]
    ranks = _name_substrings(
        symbols,
        lms_positions[order],
        (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order],
    )
    if ranks[-1] + 1 < len(lms_positions):
        reduced = np.empty(len(lms_positions), np.int32)
        reduced[order] = ranks
        order = _induced_sort(reduced, int(ranks[-1]) + 1)
    return induce(lms_positions[order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    symbols = np.append(data.astype(np.int16) + 1, np.int16(0))
    return np.ascontiguousarray(_induced_sort(symbols, 257)[1:])


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, return the LCP length of its suffix and the preceding suffix in sorted order.

    If both suffixes follow the same byte, the value is the previous position's minus one and needs no comparison.
    """
    size, positions = len(data), np.arange(len(data))
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    previous_bytes = np.insert(data.astype(np.int16), 0, _EMPTY)
    irreducible = np.flatnonzero(previous_bytes[:-1] != previous_bytes[predecessors])
    left = irreducible
    right = predecessors[irreducible]
    words = sliding_uint64(data, 1)
    match_ends = positions.copy()
    while len(irreducible):
        diff_bits = words[left] ^ words[right]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3,
            size - np.maximum(left, right),
        )
        match_ends[irreducible] = left + matched_bytes
        active = np.flatnonzero(matched_bytes == 8)
        irreducible = irreducible[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - positions
