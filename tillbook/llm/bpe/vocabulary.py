"""Byte-level BPE vocabulary: parsing tokenizer files, applying exact BPE merges and decoding token ids."""

import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    find_sorted,
    from_bytes,
    list_lengths,
    lengths_to_offsets,
    run_offsets,
    to_byte_buffer,
)

# Short words use a vectorized loop with one merge per word per iteration. That is quadratic, so long words use a heap.
LONG_WORD_BYTES = 256

_NO_MERGE = 2**31 - 1

# Parallel arrays of (word indices, token ids). Token order is preserved within each word.
Tokens = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules as flat arrays. `pairs` holds sorted, packed (left id, right id) keys."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_MERGE)
        matched, positions = find_sorted(
            self.pairs, left.astype(np.int64) << 32 | right
        )
        ranks[matched] = self.pair_ranks[positions]
        return ranks

    def _merge_short_words(
        self, word_indices: np.ndarray, ids: np.ndarray
    ) -> list[Tokens]:
        finished = []
        ranks = np.full(len(ids), _NO_MERGE)
        stale = np.arange(len(ids))
        while len(ids):
            stale = stale[(stale >= 0) & (stale < len(ids) - 1)]
            stale = stale[word_indices[stale] == word_indices[stale + 1]]
            ranks[stale] = self._ranks(ids[stale], ids[stale + 1])
            offsets = run_offsets(word_indices)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished.append((word_indices[~is_active], ids[~is_active]))
            ids[pos], ranks[pos], is_active[pos + 1] = (
                self.merged_ids[ranks[pos]],
                _NO_MERGE,
                False,
            )
            keep = np.flatnonzero(is_active)
            word_indices = word_indices[keep]
            ids = ids[keep]
            ranks = ranks[keep]
            pos = np.searchsorted(keep, pos)
            stale = np.concatenate([pos - 1, pos])
        return finished

    def _merge_long_word(self, ids: np.ndarray) -> np.ndarray:
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        is_active = np.ones(size, bool)
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        rank_cache: dict[tuple, int] = {}
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            ids[pos], is_active[right], ranks[pos], ranks[right] = (
                self.merged_ids[rank],
                False,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    if (pair := (ids[left], ids[next_pos[left]])) not in rank_cache:
                        rank_cache[pair] = self._ranks(
                            ids[[left]], ids[[next_pos[left]]]
                        ).item()
                    ranks[left] = rank_cache[pair]
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return ids[is_active]

    def merge(self, words: pa.Array, word_indices: np.ndarray) -> list[Tokens]:
        """Tokenize the words at `word_indices` by repeatedly merging the lowest-ranked pair, leftmost on ties."""
        data, offsets = to_byte_buffer(words.take(word_indices))
        lengths = np.diff(offsets)
        ids = self.byte_ids[data]
        is_short = np.repeat(lengths <= LONG_WORD_BYTES, lengths)
        tokens = self._merge_short_words(
            np.repeat(word_indices, lengths)[is_short], ids[is_short]
        )
        for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
            merged = self._merge_long_word(ids[offsets[i] : offsets[i + 1]])
            tokens.append((np.full(len(merged), word_indices[i]), merged))
        return tokens

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocab_size = len(self.token_offsets) - 1
        tokens = from_bytes(
            self.token_bytes, np.append(self.token_offsets, self.token_offsets[-1])
        )
        flat = ids.flatten().fill_null(vocab_size).to_numpy()
        data, offsets = to_byte_buffer(
            tokens.take(np.where((flat < 0) | (flat > vocab_size), vocab_size, flat))
        )
        texts = from_bytes(data, offsets[lengths_to_offsets(list_lengths(ids))])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-character table: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def parse_tokenizer(content: bytes) -> tuple[Vocabulary, dict[bytes, int]]:
    """Parse a `tokenizers` JSON file into its vocabulary and added tokens."""
    config = json.loads(content)
    _check_supported(config)
    vocab = config["model"]["vocab"]
    alphabet = _byte_level_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in vocab.items()
        if id_ not in added.values()
    }
    id_to_bytes |= {id_: token for token, id_ in added.items()}
    tokens = pa.array(
        [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
    )

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    pairs = np.array(
        [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
    )
    merged_ids = np.array([vocab[left + right] for left, right in merges], np.int32)
    byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
    return (
        Vocabulary(
            *to_byte_buffer(tokens),
            byte_ids,
            np.sort(pairs),
            np.argsort(pairs),
            merged_ids,
        ),
        added,
    )
