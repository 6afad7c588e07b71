"""Code point and character class arrays for vectorized splitting of text batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import to_byte_buffer

OTHER, SPACE, LETTER, NUMBER = range(4)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def _classify(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(map(chr, code_points), pa.string())
    masks = [
        np.isin(code_points, _WHITE_SPACE),
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
    ]
    return np.select(list(map(np.asarray, masks)), [SPACE, LETTER, NUMBER], OTHER)


class CharacterBuffer:
    """The concatenated characters of a text batch. `offsets` delimit texts and `byte_offsets` delimit characters."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bytes = to_byte_buffer(texts)
        self.byte_offsets = np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))
        self.offsets = np.searchsorted(self.byte_offsets, self.text_bytes)
        self.code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        distinct_code_points = np.flatnonzero(
            np.bincount(self.code_points, minlength=1)
        )
        class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
        class_lookup[distinct_code_points] = _classify(distinct_code_points)
        self.classes = class_lookup.take(self.code_points)

    def alphanumeric_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of alphanumeric runs. Runs never cross text boundaries."""
        is_alnum = self.classes >= LETTER
        continues_run = np.zeros(len(is_alnum) + 1, bool)
        continues_run[1:-1] = is_alnum[1:] & is_alnum[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(is_alnum & ~continues_run[:-1]),
            np.flatnonzero(is_alnum & ~continues_run[1:]) + 1,
        )
