"""Segment a text into normalised units for substring deduplication, and remove selected units.

Units are word ranges. Two units match if their words are equal, ignoring case, Unicode composition, whitespace and
the punctuation around each word. A punctuation-only line or paragraph is compared by its punctuation.
"""

import re
import string
import unicodedata
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

LINES, PARAGRAPHS = r"\n", r"\n[^\S\n]*\n"

_WORD_PATTERN = re.compile(r"(\S+)")
_EMPTY_WORD_HASH = np.uint64(xxh3_64_intdigest(b""))
# Any odd number has an inverse modulo 2^64, so all rolling hashes can be derived from one prefix sum.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class WordRanges(NamedTuple):
    """Half-open word ranges from ``start`` to ``end``, each with a 64-bit ``digest`` of its words."""

    digest: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[window_size:] - prefix_sums[:-window_size]
    return (
        window_sums * np.full(len(window_sums), _HASH_BASE_INVERSE, np.uint64).cumprod()
    )


def _build_coverage_mask(
    n_words: int, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(start, minlength=n_words + 1)
            - np.bincount(end, minlength=n_words + 1)
        )[:n_words]
        > 0
    )


@dataclass(frozen=True)
class DedupUnits:
    """Defines the text units compared during deduplication.

    Every non-blank part between matches of ``separator`` (``LINES`` or ``PARAGRAPHS``) is a unit, since boilerplate
    is mostly short. Increase ``min_words`` to keep repeated headings and greetings.
    A quotation that starts mid-line does not match any whole line, so every window of ``passage_words`` consecutive
    words is compared as well. Set it to ``None`` to disable passage matching.
    """

    separator: str = LINES
    min_words: int = 1
    passage_words: int | None = 50

    def __post_init__(self):
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 2
        ):
            raise ValueError("a unit has at least one word, and a passage at least two")

    def _read(self, text: str) -> tuple[np.ndarray, list[list[str]]]:
        """Return a hash per normalised word, and the words of each part with their punctuation intact."""
        parts = [
            part.split()
            for part in re.split(
                self.separator, unicodedata.normalize("NFC", text.casefold())
            )
        ]
        stripped_words = map(
            str.strip, chain.from_iterable(parts), repeat(string.punctuation)
        )
        return (
            np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, stripped_words)), np.uint64
            ),
            parts,
        )

    def _anchor_of_each_passage(self, hashes: np.ndarray) -> WordRanges:
        """Select each passage's anchor by winnowing, so that identical passages have identical anchors.

        The anchor is the window of two thirds of the passage length that has the smallest digest.
        """
        if self.passage_words is None or len(hashes) < self.passage_words:
            return WordRanges(hashes[:0], np.zeros(0, int), np.zeros(0, int))
        anchor_size = self.passage_words * 2 // 3
        digests = _compute_rolling_hashes(hashes, anchor_size)
        candidates = sliding_window_view(digests, self.passage_words - anchor_size + 1)
        start = candidates.argmin(axis=1) + np.arange(len(candidates))
        return WordRanges(digests[start], start, start + anchor_size)

    def parts_and_anchors(self, text: str) -> tuple[WordRanges, WordRanges]:
        """Return the line or paragraph ranges and the distinct anchors. Adjacent passages usually share an anchor."""
        hashes, parts = self._read(text)
        bounds = np.cumsum([0, *map(len, parts)])
        eligible_indices = np.flatnonzero(np.diff(bounds) >= self.min_words)
        start = bounds[eligible_indices]
        end = bounds[eligible_indices + 1]
        digests = np.array(
            [xxh3_64_intdigest(hashes[a:b]) for a, b in zip(start, end, strict=True)],
            np.uint64,
        )
        for unit in np.flatnonzero(hashes[start] == _EMPTY_WORD_HASH):
            if (hashes[start[unit] : end[unit]] == _EMPTY_WORD_HASH).all():
                digests[unit] = xxh3_64_intdigest(
                    " ".join(parts[eligible_indices[unit]]).encode()
                )
        anchors = self._anchor_of_each_passage(hashes)
        distinct_indices = np.flatnonzero(np.diff(anchors.start, prepend=-1))
        return WordRanges(digests, start, end), WordRanges(
            *(values[distinct_indices] for values in anchors)
        )

    def passages(
        self,
        text: str,
        anchor_starts: np.ndarray,
        removed_start: np.ndarray,
        removed_end: np.ndarray,
    ) -> WordRanges:
        """Return the passages with one of the given anchors, excluding those fully covered by removed ranges."""
        hashes, _ = self._read(text)
        start = np.flatnonzero(
            np.isin(self._anchor_of_each_passage(hashes).start, anchor_starts)
        )
        remaining_cumsum = np.cumsum(
            np.append(
                False, ~_build_coverage_mask(len(hashes), removed_start, removed_end)
            )
        )
        start = start[
            remaining_cumsum[start + self.passage_words] > remaining_cumsum[start]
        ]
        return WordRanges(
            _compute_rolling_hashes(hashes, self.passage_words)[start],
            start,
            start + self.passage_words,
        )


def remove_word_ranges(
    text: str, start: np.ndarray, end: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without the given word ranges, and the removed spans as code point offsets into the original.

    Each span includes the whitespace on the side with fewer line breaks, so lines are neither merged nor left empty.
    """
    tokens = _WORD_PATTERN.split(text)
    offsets = np.cumsum([0, *map(len, tokens)]).tolist()
    n_words = len(tokens) // 2
    removed_bounds = np.flatnonzero(
        np.diff(_build_coverage_mask(n_words, start, end), prepend=False, append=False)
    )
    spans = []
    for first, stop in removed_bounds.reshape(-1, 2).tolist():
        fewer_newlines_before = tokens[2 * first].count("\n") < tokens[2 * stop].count(
            "\n"
        )
        strip_leading = stop == n_words or (first > 0 and fewer_newlines_before)
        strip_trailing = first == 0 or not strip_leading
        spans.append(
            (
                offsets[2 * first + (not strip_leading)],
                offsets[2 * stop + strip_trailing],
            )
        )
    retained_bounds = [0, *chain.from_iterable(spans), len(text)]
    return (
        "".join(
            text[a:b]
            for a, b in zip(retained_bounds[::2], retained_bounds[1::2], strict=True)
        ),
        spans,
    )
