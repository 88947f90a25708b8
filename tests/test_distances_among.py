"""Test k-nearest-neighbour distances within a single point set against brute force and the general search."""

from __future__ import annotations

import numpy as np
import pytest

from windrow.operators.point_search import (
    compute_self_knn_distances,
    find_nearest_points,
    round_distances,
)


def generate_skewed_points(n: int) -> np.ndarray:
    """Generate 2D points where a third are duplicates, a third lie on a few lines, and one is an extreme outlier."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n, 2))
    points[::3] = 0.5
    points[1::3, 0] = points[1::3, 0].round() + 1e-9 * rng.random(len(points[1::3]))
    points[-1] = 1e6
    return points


@pytest.mark.parametrize(("n", "k"), [(1, 4), (3, 4), (29, 4), (1500, 4), (300, 49)])
def test_self_knn_distances_match_brute_force(n, k):
    points = generate_skewed_points(n)
    expected = np.full((n, k), np.inf)
    expected[:, :n] = np.sort(np.abs(points[:, None] - points).max(2))[:, :k]
    np.testing.assert_array_equal(
        compute_self_knn_distances(points, k, "chebyshev"), round_distances(expected)
    )


@pytest.mark.parametrize("metric", ["chebyshev", "euclidean", "manhattan"])
def test_self_knn_distances_match_general_search_on_large_input(metric):
    points = generate_skewed_points(20_000)
    np.testing.assert_array_equal(
        compute_self_knn_distances(points, 4, metric),
        find_nearest_points(points, points, 4, metric)[1],
    )
