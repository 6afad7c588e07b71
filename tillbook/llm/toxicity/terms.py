"""Extract hashed terms from text: lowercased words and their stems."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import (
    find_sorted,
    from_bytes,
    run_offsets,
    mix64,
    to_list_array,
)
from tillbook.llm.characters import CharacterBuffer
from tillbook.llm.toxicity.sparse import SparseRows

# A fixed-length prefix approximates the stem, so the model generalises to unseen forms of a word.
STEM_LENGTH = 4

# MinHash LSH parameters. Texts differing in one word in twenty almost always share a band; unrelated texts rarely do.
BANDS, _BAND_HASHES = 24, 8


class _TermOccurrences(NamedTuple):
    """The term occurrences in a batch of texts, each as a text index and an index into `hashes`."""

    texts: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray


def _hash_terms(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased word dictionary, and each token's dictionary index, text index and length."""
    chars = CharacterBuffer(texts)
    starts, ends = chars.alphanumeric_runs()
    words_and_gaps = from_bytes(
        chars.data, chars.byte_offsets[np.append(np.column_stack([starts, ends]), -1)]
    )
    words = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, chars.offsets))
    )
    return (
        pc.utf8_lower(words.dictionary.cast(pa.string())),
        words.indices.to_numpy(),
        text_ids,
        ends - starts,
    )


def _find_term_occurrences(texts: pa.Array) -> _TermOccurrences:
    words, word_ids, text_ids, lengths = _tokenize(texts)
    stems = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH).dictionary_encode()
    stemmed = np.flatnonzero(lengths > STEM_LENGTH)
    return _TermOccurrences(
        np.concatenate([text_ids, text_ids[stemmed]]),
        np.concatenate(
            [word_ids, stems.indices.to_numpy()[word_ids[stemmed]] + len(words)]
        ),
        np.concatenate([_hash_terms(words), mix64(_hash_terms(stems.dictionary))]).view(
            np.int64
        ),
    )


def _build_sparse_rows(
    row_ids: np.ndarray, columns: np.ndarray, num_rows: int, width: int
) -> SparseRows:
    pairs = np.sort(row_ids << 32 | columns)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return SparseRows(
        (pairs & 0xFFFFFFFF).astype(np.int32),
        np.searchsorted(pairs >> 32, np.arange(num_rows + 1)),
        width,
    )


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct 64-bit term hashes of each text."""
    text_ids, term_ids, hashes = _find_term_occurrences(texts)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    matrix = _build_sparse_rows(text_ids, inverse[term_ids], len(texts), len(hashes))
    return to_list_array(hashes[matrix.columns], matrix.offsets)


def copy_bands(texts: pa.Array) -> pa.Array:
    """Compute `BANDS` MinHash keys from each text's word bigrams. Near duplicates share some, exact duplicates all."""
    words, word_ids, text_ids, _ = _tokenize(texts)
    word_hashes = _hash_terms(words)[word_ids]
    previous_hashes = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )
    bigram_hashes = (mix64(previous_hashes) ^ word_hashes).astype(np.uint32)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = mix64(np.arange(1, BANDS * _BAND_HASHES + 1)).astype(np.uint32) | 1
    keys = np.tile(mix64(np.arange(BANDS)), (len(texts), 1))
    for band_multipliers in multipliers.reshape(_BAND_HASHES, BANDS):
        min_hashes = [
            np.minimum.reduceat(bigram_hashes * multiplier, offsets[non_empty])
            for multiplier in band_multipliers
        ]
        keys[non_empty] = mix64(keys[non_empty] ^ np.column_stack(min_hashes))
    return to_list_array(keys.ravel().view(np.int64), BANDS * np.arange(len(texts) + 1))


def build_term_presence_matrix(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build a binary document-term matrix over a vocabulary of sorted term hashes."""
    text_ids, term_ids, hashes = _find_term_occurrences(texts)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    in_vocabulary, positions = find_sorted(vocabulary, hashes)
    columns = np.full(len(hashes), -1)
    columns[in_vocabulary] = positions
    columns = columns[inverse][term_ids]
    return _build_sparse_rows(
        text_ids[columns >= 0], columns[columns >= 0], len(texts), len(vocabulary)
    )
