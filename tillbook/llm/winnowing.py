"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprinting that detects every long enough match."""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import sliding_uint64, ranges, run_offsets, mix64

# Hashes take eight bytes per byte of text, so they are computed in chunks that fit in the CPU cache.
_CHUNK_BYTES = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows that share a fingerprint. A run covers the window offsets in `[start, end)`."""

    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray


def _window_minima(
    data: np.ndarray, num_windows: int, gram_size: int, window_size: int
) -> np.ndarray:
    words = sliding_uint64(data, window_size)
    words = (
        words << 8 * (8 - gram_size) >> 8 * (8 - gram_size) if gram_size < 8 else words
    ) * _HASH_MULTIPLIER
    words ^= words >> 29
    grams_per_window = window_size - gram_size + 1
    hashes = np.ones(num_windows + grams_per_window - 1, np.uint64)
    for shift in (*range(0, gram_size - 8, 8), max(gram_size - 8, 0)):
        hashes += words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def winnow(
    data: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> FingerprintRuns:
    """Fingerprint each `window_size`-byte window within a text by the minimum hash of its `gram_size`-byte n-grams.

    A fingerprint depends only on the window's content, so identical windows match regardless of position.
    """
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_truncated = np.zeros(len(data), bool)
    is_truncated[ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
    starts, minima = [], []
    for chunk_start in range(0, len(data), _CHUNK_BYTES):
        chunk_truncated = is_truncated[chunk_start : chunk_start + _CHUNK_BYTES]
        chunk_minima = _window_minima(
            data[chunk_start : chunk_start + _CHUNK_BYTES + window_size],
            len(chunk_truncated),
            gram_size,
            window_size,
        )
        # Set the low bit so that zero can be the sentinel for windows that run past the end of their text.
        chunk_minima |= 1
        chunk_minima[chunk_truncated] = 0
        run_starts = run_offsets(chunk_minima)[:-1]
        starts.append(run_starts + chunk_start)
        minima.append(chunk_minima[run_starts])
    starts = np.concatenate([*starts, [len(data)]])
    minima = np.concatenate([*minima, np.zeros(0, np.uint64)])
    runs = run_offsets(minima)
    valid_runs = np.flatnonzero(minima[runs[:-1]])
    return FingerprintRuns(
        starts[runs[valid_runs]],
        starts[runs[valid_runs + 1]],
        mix64(minima[runs[valid_runs]]),
    )
