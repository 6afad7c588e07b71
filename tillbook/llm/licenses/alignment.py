"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from collections.abc import Sequence
from typing import NamedTuple

MATCH, MISS = 2, -1


class Alignment(NamedTuple):
    """An alignment result. `pairs` holds the (template index, text index) of each matching word, in order."""

    score: int
    pairs: list[tuple[int, int]]


def align(template: Sequence, text: Sequence, diagonal: int, band: int) -> Alignment:
    """Return the best local alignment that keeps template word i within `band` of text word i + `diagonal`.

    Each substitution, deletion or insertion scores `MISS`. Runs in O(len(template) * band) time.
    """
    # Each cell stores its score and a linked list of matched pairs, so no traceback matrix is needed.
    empty_cell = best_cell = (0, None)
    prev_row: dict[int, tuple] = {}
    for row, word in enumerate(template):
        current_row: dict[int, tuple] = {}
        for column in range(
            max(row + diagonal - band, 0), min(row + diagonal + band + 1, len(text))
        ):
            score, path = prev_row.get(column - 1, empty_cell)
            if word == text[column]:
                current_row[column] = (score + MATCH, (row, column, path))
                if score + MATCH > best_cell[0]:
                    best_cell = current_row[column]
                continue
            for neighbor in (
                prev_row.get(column, empty_cell),
                current_row.get(column - 1, empty_cell),
            ):
                if neighbor[0] > score:
                    score, path = neighbor
            if score + MISS > 0:
                current_row[column] = (score + MISS, path)
        prev_row = current_row
    pairs, path = [], best_cell[1]
    while path:
        row, column, path = path
        pairs.append((row, column))
    return Alignment(best_cell[0], pairs[::-1])
