"""A support vector machine (SVM) for classifying words with a gap-weighted subsequence kernel.

Two words are similar if they share short character subsequences, whose weights decay with each
skipped character (Lodhi et al., "Text classification using string kernels", 2002). This makes the
kernel robust to inserted or doubled letters. Each word is represented by its kernel values against
a few landmark words (Williams and Seeger, "Using the Nyström method to speed up kernel
machines", 2001), which reduces training to a small linear problem. The trained model is then stored
as one weight per landmark subsequence, so scoring a word takes time linear in its
length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from tablewright.llm import arrays

# Drop eigenvectors of the landmark kernel matrix with near-zero eigenvalues from the feature map.
_MIN_EIGENVALUE = 1e-6

_MAX_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel on subsequences of given ``lengths``, with ``decay`` per gap, up to ``max_gaps``."""

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.6

    def subsequences(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word indices, 64-bit hashes and weights of each gap pattern's subsequences.

        Each word is padded with spaces, and its weights are L2-normalized.
        """
        patterns = [
            (offsets, self.decay ** (offsets[-1] + 1 - length))
            for length in self.lengths
            for offsets in combinations(range(1, length + self.max_gaps), length - 1)
        ]
        sizes = np.fromiter(map(len, words), np.int64) + 2
        joined = f" {'  '.join(words)} ".encode("utf-32-le")
        code_points = np.frombuffer(joined, "<u4").astype(np.uint64)
        word_ids = arrays.segment_ids(sizes)
        remaining_chars = np.cumsum(sizes)[word_ids] - np.arange(len(word_ids))
        norms = np.sqrt(
            sum(
                weight**2 * np.maximum(sizes - offsets[-1], 0)
                for offsets, weight in patterns
            )
        )
        for offsets, weight in patterns:
            starts = np.flatnonzero(remaining_chars > offsets[-1])
            codes = code_points[starts]
            for offset in offsets:
                codes = arrays.mix64(codes, len(offsets)) + code_points[starts + offset]
            yield word_ids[starts], codes, weight / norms[word_ids[starts]]


@dataclass(frozen=True)
class WordClassifier:
    """A trained SVM, stored as one weight per subsequence hash in ``codes``."""

    kernel: SubsequenceKernel
    codes: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's signed decision score, which is positive for the positive class."""
        margins = np.full(len(words), self.bias)
        weights = np.append(self.weights, 0)
        for word_ids, codes, values in self.kernel.subsequences(words):
            margins += np.bincount(
                word_ids, values * weights[self.codes.get_indexer(codes)], len(words)
            )
        return margins


class Landmarks:
    """Landmark words with an inverted index from subsequence to word."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, words
        word_ids, codes, values = map(np.concatenate, zip(*kernel.subsequences(words)))
        order = np.argsort(codes)
        unique_codes, self._counts = np.unique(codes, return_counts=True)
        self._codes = pd.Index(unique_codes)
        self._owners = word_ids[order]
        self._amounts = values[order]

    def kernel_values(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros(len(words) * len(self.words))
        offsets = arrays.lengths_to_offsets(self._counts)
        counts = np.append(self._counts, 0)
        for word_ids, codes, values in self.kernel.subsequences(words):
            code_idx = self._codes.get_indexer(codes)
            query_idx = arrays.segment_ids(counts[code_idx])
            posting_idx = arrays.concat_ranges(offsets[code_idx], counts[code_idx])
            flat_idx = word_ids[query_idx] * len(self.words) + self._owners[posting_idx]
            np.add.at(matrix, flat_idx, values[query_idx] * self._amounts[posting_idx])
        return matrix.reshape(len(words), len(self.words))

    def fit(
        self, words: Sequence[str], labels: np.ndarray, sample_weights: np.ndarray
    ) -> WordClassifier:
        """Fit an SVM to labels of 1 and -1 using weighted squared hinge loss."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel_values(self.words))
        component_mask = eigenvalues > _MIN_EIGENVALUE
        whitening = eigenvectors[:, component_mask] / np.sqrt(
            eigenvalues[component_mask]
        )
        features = np.column_stack(
            [self.kernel_values(words) @ whitening, np.ones(len(words))]
        )

        active = np.ones(len(words), bool)
        for _ in range(_MAX_NEWTON_STEPS):
            support = features[active] * np.sqrt(sample_weights[active])[:, None]
            hessian = support.T @ support + np.eye(features.shape[1])
            coef = np.linalg.solve(
                hessian, support.T @ (labels * np.sqrt(sample_weights))[active]
            )
            previous_active = active
            active = labels * (features @ coef) < 1
            if np.array_equal(previous_active, active):
                break

        contributions = (whitening @ coef[:-1])[self._owners] * self._amounts
        weights = np.bincount(arrays.segment_ids(self._counts), contributions)
        return WordClassifier(self.kernel, self._codes, weights, float(coef[-1]))
