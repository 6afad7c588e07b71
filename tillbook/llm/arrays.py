"""Executor-side NumPy and Arrow helpers for ragged arrays, stored as a flat buffer of segments plus `offsets`."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for `values`, returning the indices of the matches and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return matched, positions[matched]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, including `padding` zero-filled positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array of any dtype. `offsets` are in items, not bytes."""
    byte_offsets = pa.array(offsets * items.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from a flat array and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def split_by_weight(
    values: pa.Array, weights: np.ndarray, limit: int
) -> Iterator[pa.Array]:
    """Split an array into slices whose total weight, excluding the last element, is at most `limit`."""
    split_points = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return (
        values[start:end] for start, end in zip(split_points[:-1], split_points[1:])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by `key` to a total weight of about `limit` each, keeping each key in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_starts = run_offsets(rows[key].to_numpy())[:-1]
        split_points = key_starts[
            run_offsets(lengths_to_offsets(weight_fn(rows))[key_starts] // limit)[:-1]
        ]
        yield from (
            rows[start:end] for start, end in zip(split_points[:-1], split_points[1:])
        )
        pending = [rows[split_points[-1] :]]
    yield from pending
