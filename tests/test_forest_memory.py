"""Test that processing random forest trees in batches bounds memory usage without changing the trees."""

from __future__ import annotations

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest import mock

import numpy as np

from tests.test_learners import fit, fit_and_predict, power_curve
from windrow.models import forest


def peak_bytes_of_a_fit() -> int:
    x, y = power_curve(50_000, 6)
    tracemalloc.start()
    fit("RF", {"max_depth": [2]}, x, y)
    return tracemalloc.get_traced_memory()[1]


def test_peak_memory_per_block_stays_close_to_bootstrap_size():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(peak_bytes_of_a_fit).result() < 40 << 20


def test_predictions_are_independent_of_tree_batch_size():
    x, y = power_curve(200, 4)
    x[:, 2:] = x[:, 2:] > 1
    param_grid = {"n_estimators": [3, 256], "max_features": [1, 3, 4], "max_depth": [6]}
    expected = fit_and_predict("RF", param_grid, x, y, x)
    with mock.patch.object(forest, "DRAWS_AT_ONCE", 1400):
        np.testing.assert_array_equal(
            fit_and_predict("RF", param_grid, x, y, x, n_blocks=2), expected
        )
