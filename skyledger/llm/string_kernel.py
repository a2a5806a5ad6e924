"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem approximation.

Word similarity is based on shared subsequences: letters in the same order, adjacent or not. Every skipped letter
multiplies a match's weight by ``decay``, so a word with inserted or missing characters stays similar to the original.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

_WORD_BATCH_SIZE = 1024
# A subsequence's hash code is the sum of its scrambled 21-bit code points times these multipliers. It stays below
# 2^53, so floating-point matrix products compute it exactly.
_POSITION_MULTIPLIERS = np.random.default_rng(0).integers(1 << 28, 1 << 29, 8)
_SCRAMBLE, _LETTER_MASK = 1_296_121, (1 << 21) - 1


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given ``lengths`` that skip at most ``max_gap`` letters.

    Word boundaries count as letters. Each word is normalised by the self-similarity of a word of the same length
    with no repeated subsequences.
    """

    lengths: Sequence[int] = (3, 4, 5)
    decay: float = 0.7
    max_gap: int = 2

    def _patterns(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix that encodes words of ``size`` letters as subsequence codes, and each code's weight."""
        patterns = [
            (first, *rest)
            for length in self.lengths
            for first in range(size)
            for rest in combinations(
                range(first + 1, min(size, first + length + self.max_gap)), length - 1
            )
        ]
        encoding_matrix = np.zeros((size, len(patterns)))
        for column, positions in enumerate(patterns):
            encoding_matrix[positions, column] = _POSITION_MULTIPLIERS[: len(positions)]
        weights = np.array(
            [
                self.decay ** (positions[-1] - positions[0] + 1 - len(positions))
                for positions in patterns
            ]
        )
        return encoding_matrix, weights / np.linalg.norm(weights)

    def features(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices, subsequence codes (one row per word) and code weights per batch of equal-length words."""
        sizes = np.fromiter(map(len, words), int, len(words))
        for size in np.unique(sizes[sizes > 0]):
            encoding_matrix, weights = self._patterns(size + 2)
            word_indices = np.flatnonzero(sizes == size)
            for rows in np.split(
                word_indices,
                range(_WORD_BATCH_SIZE, len(word_indices), _WORD_BATCH_SIZE),
            ):
                code_points = np.full((len(rows), size + 2), ord(" "), np.uint32)
                code_points[:, 1:-1] = (
                    words[rows].astype(f"U{size}").view(np.uint32).reshape(-1, size)
                )
                yield rows, (
                    (code_points * _SCRAMBLE & _LETTER_MASK) @ encoding_matrix
                ).astype(np.int64), weights


class Landmarks:
    """Basis words for the Nystroem approximation, with an inverted index of their subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: np.ndarray):
        self.kernel, self.words = kernel, words
        batches = [
            (np.repeat(rows, len(weights)), codes.ravel(), np.tile(weights, len(rows)))
            for rows, codes, weights in kernel.features(words)
        ]
        landmark_indices, codes, weights = map(
            np.concatenate, zip(*batches, strict=True)
        )
        order = np.argsort(codes, kind="stable")
        self._owners = landmark_indices[order]
        self._weights = weights[order]
        unique_codes, self._starts, self._counts = np.unique(
            codes[order], return_index=True, return_counts=True
        )
        self.codes = pd.Index(unique_codes)

    def similarities(self, words: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between ``words`` (rows) and the landmarks (columns)."""
        n_landmarks = len(self.words)
        result = np.zeros((len(words), n_landmarks))
        for rows, codes, weights in self.kernel.features(words):
            code_indices = self.codes.get_indexer(codes.ravel()).reshape(codes.shape)
            row, column = np.nonzero(code_indices >= 0)
            starts = self._starts[code_indices[row, column]]
            counts = self._counts[code_indices[row, column]]
            entries = np.arange(counts.sum()) + np.repeat(
                starts - (counts.cumsum() - counts), counts
            )
            flat_indices = np.repeat(row, counts) * n_landmarks + self._owners[entries]
            products = np.repeat(weights[column], counts) * self._weights[entries]
            result[rows] = np.bincount(
                flat_indices, products, len(rows) * n_landmarks
            ).reshape(-1, n_landmarks)
        return result

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients into per-subsequence weights that produce the same scores."""
        return np.add.reduceat(coefficients[self._owners] * self._weights, self._starts)


@dataclass(frozen=True)
class KernelSvm:
    """A trained SVM. ``weights`` are per subsequence, so scoring cost is independent of the number of landmarks."""

    kernel: SubsequenceKernel
    codes: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        result = np.full(len(words), self.bias)
        padded_weights = np.append(self.weights, 0.0)
        for rows, codes, weights in self.kernel.features(words):
            result[rows] += (
                padded_weights[self.codes.get_indexer(codes.ravel())].reshape(
                    codes.shape
                )
                @ weights
            )
        return result


def _minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularised squared hinge loss with the primal Newton method (Keerthi and DeCoste, 2005).

    Stops when the objective barely improves, as happens once the support vectors stop changing.
    """

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = labels * (features @ weights) < 1
        scaled = features[is_support] * np.sqrt(costs[is_support, None])
        normal_matrix = scaled.T @ scaled + np.eye(len(weights))
        step = (
            np.linalg.solve(
                normal_matrix, scaled.T @ (labels * np.sqrt(costs))[is_support]
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-4):
            return best_weights
        weights = best_weights


def fit_svm(
    landmarks: Landmarks, words: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> KernelSvm:
    """Train an SVM on Nystroem features: similarities to the landmarks, whitened by the landmark kernel matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.similarities(landmarks.words))
    above_tolerance = eigenvalues > 1e-8
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = np.column_stack(
        [landmarks.similarities(words) @ whitening, np.ones(len(words))]
    )
    weights = _minimize_squared_hinge(features, np.where(is_positive, 1.0, -1.0), costs)
    return KernelSvm(
        landmarks.kernel,
        landmarks.codes,
        landmarks.fold(whitening @ weights[:-1]),
        float(weights[-1]),
    )
