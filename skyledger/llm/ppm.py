"""Byte-level prediction by partial matching (PPM) with static counts: escape method C with exclusion (Moffat, 1990).

A *gram* is a byte n-gram packed into one integer, with the predicted byte in the lowest 8 bits and its context above.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import flatten_to_bytes

MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in UTF-8 and is never predicted.
START_BYTE = 0xFF

_SPACE_BYTE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


def suffix_mask(depth: int) -> int:
    """Return a bitmask that selects an n-gram's predicted byte and ``depth`` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def to_byte_stream(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized byte stream to encode and the start offset of each text.

    Texts are lowercased and each run of non-letter ASCII characters is collapsed to one space, since case, digits and
    markup carry no information about the language.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    stream = np.insert(
        _BYTE_NORMALIZATION_TABLE[data], np.repeat(offsets[:-1], order), START_BYTE
    )
    is_space = stream == _SPACE_BYTE
    stream = stream[~(is_space & np.roll(is_space, 1))]
    return stream, np.flatnonzero(stream == START_BYTE)[::order]


def extract_ngrams(stream: np.ndarray, order: int, start: int, end: int) -> np.ndarray:
    """Return the packed n-gram ending at each position in ``[start, end)``."""
    overlap = min(order, start)
    chunk = stream[start - overlap : end].astype(np.uint32 if order < 4 else np.int64)
    grams = chunk.copy()
    for lag in range(1, order + 1):
        grams[lag:] |= chunk[:-lag] << 8 * lag
    return grams[overlap:]


def _search_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing."""
    if len(keys) == 0:
        return np.full(len(values), -1)
    indices = np.searchsorted(keys, values).clip(max=len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for all contexts of one length. Each value array ends with a sentinel entry for unseen keys.

    ``ruled_out`` is the exclusion count: the total count of a context's bytes in the next shorter context. After an
    escape, those bytes are no longer candidates there.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """N-gram counts for one language. The input must include all suffixes of every n-gram."""

    def __init__(
        self, order: int, depths: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            indices = np.flatnonzero(depths == depth)
            indices = indices[np.argsort(grams[indices])]
            self._levels.append(self._level(depth, grams[indices], counts[indices]))

    def _level(
        self, depth: int, grams: np.ndarray, counts: np.ndarray
    ) -> _ContextLevel:
        contexts, context_idx, distinct_counts = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        suffix_counts = np.zeros(len(grams))
        if depth:
            lower_level = self._levels[depth - 1]
            suffix_counts = lower_level.counts[
                _search_sorted(lower_level.grams, grams & suffix_mask(depth - 1))
            ]
        return _ContextLevel(
            grams=grams,
            counts=np.append(counts, 0),
            contexts=contexts,
            totals=np.append(np.bincount(context_idx, counts), 0),
            escapes=np.append(distinct_counts, 1),
            ruled_out=np.append(np.bincount(context_idx, suffix_counts), 0),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return each predicted byte's code length in bits, backing off from the longest context to a uniform model."""
        bits = np.zeros(len(grams))
        pending = np.flatnonzero(grams & 0xFF != START_BYTE)
        excluded = np.zeros(len(pending))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffix = grams[pending] & suffix_mask(depth)
            context_idx = _search_sorted(level.contexts, suffix >> 8)
            count = level.counts[_search_sorted(level.grams, suffix)]
            escape = level.escapes[context_idx]
            unseen = count == 0
            bits[pending] += np.log2(
                (level.totals[context_idx] - excluded + escape)
                / np.where(unseen, escape, count)
            )
            pending = pending[unseen]
            excluded = level.ruled_out[context_idx[unseen]]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits
