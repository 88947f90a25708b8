"""Explicit feature maps for SVM kernels, so that training needs only sums over rows rather than a full Gram matrix.

The linear and cubic maps are exact. The RBF kernel is approximated using landmarks (the Nystroem method).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement, permutations

import numpy as np

from windrow.models.learner import Block, ModelPart, PartialSums, total
from windrow.operators.hashing import hash_to_uniforms

POLYNOMIAL_DEGREE = 3
LANDMARKS_PER_FEATURE = 16
LANDMARK_SAMPLING_ROUNDS = 4


def build_kernel_map(kernel: str, gamma: float, landmarks: np.ndarray) -> ModelPart:
    """Build the arrays required by `kernel_features`."""
    mapping = {"kernel": np.array(kernel)}
    if kernel == "rbf":
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.exp(-gamma * _squared_distances(landmarks, landmarks))
        )
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        projection = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).T
        mapping |= {
            "gamma": np.array(gamma),
            "landmarks": landmarks,
            "rotation": projection,
        }
    return mapping


def kernel_features(mapping: ModelPart, x: np.ndarray) -> np.ndarray:
    """Map `x` to a matrix with one row per kernel feature, followed by a row of ones for the intercept."""
    if mapping["kernel"] == "rbf":
        features = mapping["rotation"] @ np.exp(
            -mapping["gamma"] * _squared_distances(mapping["landmarks"], x)
        )
    elif mapping["kernel"] == "poly":
        monomials = list(
            combinations_with_replacement(range(x.shape[1]), POLYNOMIAL_DEGREE)
        )
        coefficients = [
            [math.sqrt(len(set(permutations(monomial))))] for monomial in monomials
        ]
        features = coefficients * x.T[np.array(monomials)].prod(1)
    else:
        features = x.T
    return np.vstack([features, np.ones(len(x))])


class LandmarkSelector:
    """Selects landmarks from the full dataset, as in scalable k-means++ (Bahmani et al., 2012).

    Each pass samples rows weighted by their squared distance to the nearest existing landmark. A final pass moves each
    landmark to the centroid of its cluster.
    """

    def __init__(self, n_features: int):
        self.points = np.zeros((0, n_features))
        self.passes = 0

    @property
    def done(self) -> bool:
        """Whether `points` are final."""
        return self.passes > LANDMARK_SAMPLING_ROUNDS

    def measure(self, block: Block) -> PartialSums | _BottomKSample:
        """Compute one block's partial aggregate for the next pass."""
        return total(map(self._measure_chunk, block.chunks(8192)))

    def update(self, totals: PartialSums | _BottomKSample) -> None:
        """Update the landmarks from the aggregated result of one pass over all blocks."""
        self.passes += 1
        if self.done:
            counts, sums = totals
            self.points = sums[counts > 0] / counts[counts > 0, None]
        else:
            self.points = np.unique(np.vstack([self.points, totals.points]), axis=0)

    def _measure_chunk(self, chunk: Block) -> PartialSums | _BottomKSample:
        sq_distances = sum(
            (point_col[:, None] - x_col) ** 2
            for point_col, x_col in zip(self.points.T, chunk.x.T)
        )
        if self.passes == LANDMARK_SAMPLING_ROUNDS:
            assignments = sq_distances.argmin(0) == np.arange(len(self.points))[:, None]
            return PartialSums([assignments.sum(1), assignments @ chunk.x])
        weights = sq_distances.min(0) + 1e-300 if self.passes else 1
        sample_keys = (
            -np.log1p(-hash_to_uniforms(chunk.ids, 1, self.passes)[:, 0]) / weights
        )
        return _BottomKSample.of(
            sample_keys,
            chunk.x,
            LANDMARKS_PER_FEATURE * chunk.x.shape[1] // LANDMARK_SAMPLING_ROUNDS,
        )


@dataclass(frozen=True)
class _BottomKSample:
    """A mergeable sample of the `size` rows with the smallest random keys (`lots`)."""

    lots: np.ndarray
    points: np.ndarray
    size: int

    @classmethod
    def of(
        cls, sample_keys: np.ndarray, points: np.ndarray, size: int
    ) -> _BottomKSample:
        indices = np.argsort(sample_keys)[:size]
        return cls(sample_keys[indices], points[indices], size)

    def __add__(self, other: _BottomKSample) -> _BottomKSample:
        return self.of(
            np.append(self.lots, other.lots),
            np.vstack([self.points, other.points]),
            self.size,
        )


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)
