"""Tokenization that handles simple obfuscation, and task-local toxicity scoring of words."""

import heapq
import random
import re
import string
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.string_kernel import KernelSvm

# Longer words (e.g. in scripts without spaces) are split into sliding windows of this size with 50% overlap.
WORD_WINDOW = 24
NUM_TOP_MARGINS = 3
MAX_CACHED_WORDS = 400_000
# Margin of a clearly non-toxic word. Lower margins are clipped to this so that they cannot offset toxic words.
CLEAN_MARGIN = -1.0

_PUNCTUATION = string.punctuation.encode()
_SYMBOL_PATTERN = re.compile(r"[^\w\s]+")
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
FEATURE_SCHEMA = "worst_word string, evidence array<double>"
_FEATURE_ARROW_TYPE = pa.struct(
    {"worst_word": pa.string(), "evidence": pa.list_(pa.float64())}
)


def _iter_word_windows(word: str) -> Iterator[str]:
    stride = WORD_WINDOW // 2
    return (
        word[start : start + WORD_WINDOW]
        for start in range(0, max(len(word) - stride, 1), stride)
    )


def _tokenize_text(text: str, has_spaced_letters: bool) -> list[str]:
    words = text.split()
    if not "".join(words).isalnum():
        words = _SYMBOL_PATTERN.sub("", text).split()
    if has_spaced_letters:
        words += (
            letters.replace(" ", "")
            for letters in _SPACED_LETTERS_PATTERN.findall(text)
        )
    if max(map(len, words), default=0) > WORD_WINDOW:
        words = chain.from_iterable(map(_iter_word_windows, words))
    return list(dict.fromkeys(words))


def extract_unique_words(texts: pa.Array) -> list[list[str]]:
    """Return each text's distinct lowercase words, with symbols stripped and s p a c e d letters joined."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    normalized = [text.translate(None, _PUNCTUATION).decode() for text in lowercased]
    has_spaced_letters = pc.match_substring_regex(
        pa.array(normalized, pa.string()), r" \S \S "
    ).to_pylist()
    return list(map(_tokenize_text, normalized, has_spaced_letters))


def generate_obfuscations(word: str) -> list[str]:
    """Generate deterministic variants of a word with one letter inserted, doubled or deleted."""
    if len(word) < 4:
        return []
    rng = random.Random(word)
    inner_positions = range(1, len(word) - 1)
    inserted = (
        word[:i] + rng.choice(string.ascii_lowercase) + word[i:]
        for i in range(1, len(word), 2)
    )
    doubled = (word[: i + 1] + word[i:] for i in rng.sample(inner_positions, 2))
    deleted = (
        word[:i] + word[i + 1 :]
        for i in rng.sample(inner_positions, 2)
        if len(word) > 5
    )
    return [*inserted, *doubled, *deleted]


class ToxicityFeatureExtractor:
    """Extracts each text's ``worst_word`` and its ``evidence`` features: top margins and log distinct word count."""

    def __init__(self, svm: KernelSvm):
        self._svm = svm
        self._margins: dict[str, float] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._margins) > MAX_CACHED_WORDS:
            self._margins.clear()
        words_per_text = extract_unique_words(texts)
        uncached = list(
            dict.fromkeys(
                filterfalse(
                    self._margins.__contains__, chain.from_iterable(words_per_text)
                )
            )
        )
        self._margins.update(
            zip(
                uncached,
                self._svm.margins(np.array(uncached, object)).tolist(),
                strict=True,
            )
        )
        return pa.array(list(map(self._evidence, words_per_text)), _FEATURE_ARROW_TYPE)

    def _evidence(self, words: list[str]) -> tuple[str | None, list[float]]:
        top_words = heapq.nlargest(
            NUM_TOP_MARGINS, words, key=self._margins.__getitem__
        )
        margins = [max(self._margins[word], CLEAN_MARGIN) for word in top_words]
        margins += [CLEAN_MARGIN] * (NUM_TOP_MARGINS - len(top_words))
        return next(iter(top_words), None), [*margins, np.log1p(len(words))]
