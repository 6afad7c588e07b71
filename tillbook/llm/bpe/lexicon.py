"""A minimal acyclic finite-state transducer (FST) that maps words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where all words passing through that arc share it. The remaining output then
depends less on a word's prefix, so common suffixes map to equivalent states, which are stored only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import find_sorted, lengths_to_offsets, ranges, to_byte_buffer
from tillbook.llm.bpe.vocabulary import Tokens

_NOT_FINAL, _NOTHING = -1, 0


@dataclass(frozen=True)
class Lexicon:
    """The FST as flat arrays. `arcs` holds sorted, packed (state, byte) keys. The last state is the start state."""

    arcs: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_ids: np.ndarray
    output_offsets: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Look up all words in one vectorized traversal. Return the tokens of hits and the indices of misses."""
        data, offsets = to_byte_buffer(words)
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), len(self.final_outputs) - 1)
        emitted = [np.zeros((2, 0), np.int64)]
        while len(active):
            at_end = positions == offsets[active + 1]
            final_outputs = self.final_outputs[states[at_end]]
            accepted[active[at_end]] = final_outputs != _NOT_FINAL
            emitted.append([active[at_end], final_outputs])
            active = active[~at_end]
            positions = positions[~at_end]
            states = states[~at_end]
            matched, arc_indices = find_sorted(self.arcs, states << 8 | data[positions])
            active = active[matched]
            positions = positions[matched] + 1
            states = self.arc_targets[arc_indices]
            emitted.append([active, self.arc_outputs[arc_indices]])
        word_indices, outputs = np.concatenate(emitted, axis=1)
        valid = np.flatnonzero(accepted[word_indices] & (outputs != _NOTHING))
        starts = self.output_offsets[outputs[valid]]
        lengths = self.output_offsets[outputs[valid] + 1] - starts
        tokens = (
            np.repeat(word_indices[valid], lengths),
            self.output_ids[ranges(starts, lengths)],
        )
        return tokens, np.flatnonzero(~accepted)


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> Lexicon:
    """Build the minimal FST that accepts exactly the given words and emits their token ids."""
    outputs: dict[tuple, int] = {(): _NOTHING}
    states: dict[tuple, int] = {}

    def intern_output(ids: tuple[int, ...]) -> int:
        return outputs.setdefault(ids, len(outputs))

    def build_state(
        subtree: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        """Build the state for the sorted `subtree` entries, which share `depth` leading bytes and `num_emitted` ids."""
        final_output, arcs = _NOT_FINAL, []
        for byte, group in groupby(subtree, lambda entry: entry[0][depth : depth + 1]):
            branch = list(group)
            prefix = commonprefix([ids for _, ids in branch])
            if byte:
                arcs.append(
                    (
                        byte[0],
                        build_state(branch, depth + 1, len(prefix)),
                        intern_output(prefix[num_emitted:]),
                    )
                )
            else:
                final_output = intern_output(prefix[num_emitted:])
        return states.setdefault((final_output, tuple(arcs)), len(states))

    build_state(sorted(entries.items()), 0, 0)
    arcs = [
        (state_id << 8 | byte, *rest)
        for (_, outgoing), state_id in states.items()
        for byte, *rest in outgoing
    ]
    return Lexicon(
        *np.array(arcs, np.int64).reshape(-1, 3).T.copy(),
        np.array([final_output for final_output, _ in states], np.int32),
        np.fromiter(chain.from_iterable(outputs), np.int32),
        lengths_to_offsets(np.fromiter(map(len, outputs), np.int64)),
    )
