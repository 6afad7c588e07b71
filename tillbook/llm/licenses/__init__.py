"""License notice detection.

Templates and texts are normalized to lowercase alphanumerics, so line breaks, punctuation and comment markers
are ignored. An inverted index of the templates' winnowed fingerprints finds candidate positions in each text.
A banded word-level alignment at each candidate then gives the template coverage and the matched span. The index
size depends only on the templates, and no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    lengths_to_offsets,
    find_segment_ids,
    ranges,
    to_list_array,
)
from tillbook.llm.characters import LETTER, CharacterBuffer
from tillbook.llm.documents import map_texts
from tillbook.llm.licenses.alignment import align
from tillbook.llm.licenses.templates import TEMPLATES, Template
from tillbook.llm.winnowing import winnow

# Fingerprints hash `GRAM` letters. Any run of `WINDOW` letters shared with a template yields a shared fingerprint.
GRAM, WINDOW = 10, 16
MIN_COVERAGE = 0.8

# Minimum fraction of a template's fingerprints that a candidate position must match before it is aligned.
MIN_VOTES = 0.1

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_FILTER_SIZE = 2**16


class _WordBuffer:
    """Normalized words of a batch of texts. Non-ASCII letters are folded to one byte each, which suffices to match."""

    def __init__(self, texts: pa.Array) -> None:
        self.characters = chars = CharacterBuffer(texts)
        self.starts, self.ends = chars.alphanumeric_runs()
        self.offsets = np.searchsorted(self.starts, chars.offsets)
        self.letter_offsets = lengths_to_offsets(self.ends - self.starts)
        code_points = chars.code_points.compress(chars.classes >= LETTER)
        self.letters = (
            code_points.astype(np.uint8)
            | ord(" ")
            | (code_points > 0x7F).view(np.uint8) << 7
        )

    def spelled(self, first_word: int, end_word: int) -> list[bytes]:
        boundaries = self.letter_offsets[first_word : end_word + 1].tolist()
        return [
            self.letters[start:stop].tobytes()
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed fingerprints and the letter offset at which each is first selected."""
        starts, _, fingerprints = winnow(
            self.letters, self.letter_offsets[self.offsets], GRAM, WINDOW
        )
        return fingerprints, starts


class _Match(NamedTuple):
    score: int
    coverage: float
    license: str
    first_word: int
    last_word: int


class _Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        words = _WordBuffer(
            pa.array([template.text for template in templates], pa.string())
        )
        code_points = words.characters.code_points
        in_braces = (
            np.cumsum(code_points == ord("{")) > np.cumsum(code_points == ord("}"))
        )[words.starts]
        bounds = list(zip(words.offsets, words.offsets[1:]))
        self.min_coverage = min_coverage
        self.licenses = [template.license for template in templates]
        self.wordings = [words.spelled(start, end) for start, end in bounds]
        self.required = [
            set(np.flatnonzero(in_braces[start:end]).tolist()) for start, end in bounds
        ]
        self.bands = np.diff(words.offsets) // 8 + 2

        fingerprints, positions = words.fingerprints()
        order = np.argsort(fingerprints)
        word_ids = find_segment_ids(words.letter_offsets, positions[order])
        self.index = fingerprints[order]
        self.index_templates = find_segment_ids(words.offsets, word_ids)
        self.index_places = word_ids - words.offsets[self.index_templates]
        self.maybe_indexed = np.isin(np.arange(_FILTER_SIZE), self.index % _FILTER_SIZE)
        self.votes_needed = MIN_VOTES * np.bincount(
            self.index_templates, minlength=len(templates)
        )
        if not self.votes_needed.all():
            raise ValueError(f"every template must have at least {WINDOW} letters")

    def _candidates(self, words: _WordBuffer) -> list[tuple[int, int, int]]:
        """Return (template id, word index, implied start word) for fingerprint hits with enough votes in their band."""
        fingerprints, positions = words.fingerprints()
        prefiltered = np.flatnonzero(self.maybe_indexed[fingerprints.astype(np.uint16)])
        starts = np.searchsorted(self.index, fingerprints[prefiltered])
        counts = (
            np.searchsorted(self.index, fingerprints[prefiltered], side="right")
            - starts
        )
        postings = ranges(starts, counts)
        hits = find_segment_ids(
            words.letter_offsets, np.repeat(positions[prefiltered], counts)
        )
        template_ids = self.index_templates[postings]
        diagonals = hits - self.index_places[postings]
        keys = (template_ids << 40) + diagonals
        bands = self.bands[template_ids]
        sorted_keys = np.sort(keys)
        votes = np.searchsorted(
            sorted_keys, keys + bands, side="right"
        ) - np.searchsorted(sorted_keys, keys - bands)
        mask = votes >= self.votes_needed[template_ids]
        return sorted(
            zip(
                template_ids[mask].tolist(),
                hits[mask].tolist(),
                diagonals[mask].tolist(),
            )
        )

    def _matches(self, words: _WordBuffer) -> Iterator[_Match]:
        aligned_up_to = (-1, -1)
        for template_id, hit, diagonal in self._candidates(words):
            if (template_id, hit) <= aligned_up_to:
                continue
            template_words = self.wordings[template_id]
            band = int(self.bands[template_id])
            row = find_segment_ids(words.offsets, hit)
            start = max(diagonal - band, int(words.offsets[row]))
            end = min(
                diagonal + len(template_words) + band, int(words.offsets[row + 1])
            )
            score, pairs = align(
                template_words, words.spelled(start, end), diagonal - start, band
            )
            if not pairs:
                continue
            aligned_up_to = (template_id, start + pairs[-1][1])
            coverage = len(pairs) / len(template_words)
            if coverage >= self.min_coverage and self.required[template_id] <= {
                position for position, _ in pairs
            }:
                yield _Match(
                    score,
                    coverage,
                    self.licenses[template_id],
                    start + pairs[0][1],
                    start + pairs[-1][1],
                )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, selected = _WordBuffer(texts), []
        covered = np.zeros(len(words.starts), bool)
        for match in sorted(
            self._matches(words),
            key=lambda match: (-match.score, -match.coverage, match[2:]),
        ):
            span = covered[match.first_word : match.last_word + 1]
            if span.mean() < 0.5:
                span[:] = True
                selected.append(match)
        selected.sort(key=lambda match: match.first_word)
        records = []
        for match in selected:
            text_start = words.characters.offsets[
                find_segment_ids(words.offsets, match.first_word)
            ]
            span = (
                words.starts[match.first_word] - text_start,
                words.ends[match.last_word] - text_start,
            )
            records.append((match.license, match.coverage, *span))
        offsets = np.searchsorted(
            [match.first_word for match in selected], words.offsets
        )
        return to_list_array(pa.array(records, _MATCH_ARROW_TYPE), offsets)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `license_matches`: the `license`, `coverage`, `start` and `end` of each notice, in text order.

    Coverage is the fraction of a template's words matched in order. Spans are zero-based, end-exclusive code point
    offsets. When matches mostly overlap, the highest alignment score is kept; ties are broken by higher coverage,
    then by license identifier. Null and empty texts have no matches, and long texts are never truncated. All rows
    are preserved, including duplicates, and empty input gives empty output.
    """
    return docs.withColumn(
        "license_matches", map_texts(_Scanner(templates, min_coverage), _MATCHES_SCHEMA)
    )
