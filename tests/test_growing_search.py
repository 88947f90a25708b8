"""Tests for incremental nearest-neighbour search over expanding training sets."""

from __future__ import annotations

import numpy as np
import pytest

from windrow.operators.point_search import (
    IncrementalPointIndex,
    PointIndex,
    find_nearest_points,
)

STEPS = range(1, 8)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev"])
@pytest.mark.parametrize(
    ("n_points", "decimals", "drift"),
    [(3000, 9, 0), (3000, 0, 0), (6000, 2, 20), (12, 1, 0)],
)
def test_incremental_search_matches_full_search_at_every_step(
    metric, n_points, decimals, drift
):
    rng = np.random.default_rng(0)
    point_steps = rng.choice([2, 3, 5, 6, 7], n_points)
    query_steps = np.sort(rng.choice(STEPS, 500))
    points = (
        rng.normal(size=(n_points, 2)) + drift * (7 - point_steps[:, None])
    ).round(decimals)
    queries = rng.normal(size=(len(query_steps), 2)).round(decimals)
    results = list(
        IncrementalPointIndex(points, point_steps, STEPS, 5, metric).nearest(
            queries, query_steps
        )
    )
    assert [step for step, *_ in results] == [
        step for step in STEPS if step >= point_steps.min()
    ]
    for step, rows, distances in results:
        active_rows = np.flatnonzero(point_steps <= step)
        expected_rows, expected_distances = find_nearest_points(
            points[active_rows], queries[query_steps <= step], 5, metric
        )
        np.testing.assert_array_equal(rows, active_rows[expected_rows])
        np.testing.assert_array_equal(distances, expected_distances)


def test_query_searches_full_index_only_at_its_first_step(monkeypatch):
    query_counts = []
    original_nearest = PointIndex.nearest

    def nearest_spy(index: PointIndex, queries: np.ndarray) -> tuple:
        query_counts.append(len(queries))
        return original_nearest(index, queries)

    monkeypatch.setattr(PointIndex, "nearest", nearest_spy)
    points = np.random.default_rng(0).normal(size=(700, 2))
    point_steps = np.repeat(STEPS, 100)
    results = IncrementalPointIndex(points, point_steps, STEPS, 5, "euclidean").nearest(
        points, point_steps
    )
    assert [len(rows) for _, rows, _ in results] == [100 * step for step in STEPS]
    assert sum(query_counts) == len(points)
