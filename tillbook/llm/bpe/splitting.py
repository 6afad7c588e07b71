"""Pre-tokenization for byte-level BPE: splits texts into the words within which merges are applied.

A word is an English contraction suffix; a run of letters, numbers or other symbols with an optional leading space;
or a whitespace run minus its last character. Added tokens, such as an end-of-text token, are extracted first.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import from_bytes, ranges
from tillbook.llm.characters import SPACE, CharacterBuffer

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _added_token_spans(chars: CharacterBuffer, tokens: Collection[bytes]) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or b"(?!)"
    )
    offsets = chars.text_bytes.tolist() if tokens else []
    spans = [
        match.span()
        for bounds in zip(offsets, offsets[1:])
        for match in pattern.finditer(chars.data, *bounds)
    ]
    return np.searchsorted(
        chars.byte_offsets, np.array(spans, np.int64).reshape(-1, 2)
    ).T


def _split_off_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True


def split_words(
    texts: pa.Array, added_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat binary array of words and each text's offsets into it."""
    chars = CharacterBuffer(texts)
    token_starts, token_ends = _added_token_spans(chars, added_tokens)
    is_boundary = np.zeros(len(chars.classes) + 1, bool)
    is_boundary[np.concatenate([chars.offsets, token_starts, token_ends])] = True

    is_space = chars.classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_leading_space = is_last_space & (chars.code_points[:-1] == ord(" "))
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (chars.classes[1:] != chars.classes[:-1]) & ~is_leading_space
    is_word_start[:-2] |= is_last_space
    _split_off_contractions(chars.code_points, is_word_start, is_boundary)
    is_word_start[ranges(token_starts + 1, token_ends - token_starts - 1)] = False

    word_offsets = np.flatnonzero(is_word_start)
    return from_bytes(chars.data, chars.byte_offsets[word_offsets]), np.searchsorted(
        word_offsets, chars.offsets
    )
