"""Tests that multi-block groups match single-task results with bounded scratch space, shuffles and memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.brute_force import to_pandas
from windrow.models.support_vectors import _smoothed_abs_derivatives
from windrow.operators.blocks import split_by_size
from windrow.operators.concordance import kendall_tau
from windrow.operators.frames import derive
from windrow.operators.information import knn_mutual_information
from windrow.operators.neighbours import search_block
from windrow.operators.point_search import find_nearest_points
from windrow.runtime import BLOCK_ROWS_KEY, _scratch_tables, scratch_scope


def count_scratch_rows(spark) -> int:
    """Return the total row count of all scratch tables written in the current scope."""
    return sum(spark.read.parquet(path).count() for path in _scratch_tables.get())


@pytest.mark.parametrize("block_rows", [150, 1100])
def test_mutual_information_with_ties_is_exact_without_materializing_a_row_per_feature(
    spark, configure, tmp_path, block_rows
):
    features = {
        "smooth": "sin(id)",
        "hour": "id % 24",
        "calm": "greatest(cos(3 * id) - 0.9, 0)",
        "flat": "1",
    }
    df = derive(
        spark.range(3100),
        g="id < 100",
        y="greatest(round(sin(id) + cos(7 * id) / 4, 1), 0)",
        **features,
    )

    def compute_scores() -> list:
        return sorted(
            knn_mutual_information(df, ["g"], list(features), "y")
            .drop("seconds")
            .collect()
        )

    single_block_scores = compute_scores()
    configure(BLOCK_ROWS_KEY, block_rows)
    with scratch_scope(spark):
        assert compute_scores() == single_block_scores
        assert 0 < count_scratch_rows(spark) < 1.1 * 3100


def test_kendall_tau_does_not_explode_rows_per_column_pair(spark, configure):
    configure(BLOCK_ROWS_KEY, 1000)
    n, n_swapped = 40_000, 10_000
    df = derive(spark.range(n), g="0", a="id", b=f"(id + {n_swapped}) % {n}")
    result_df = kendall_tau(df, ["g"], ["a", "b"])
    assert "Generate" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    actual = result_df.first()
    assert actual.n_pairs == n
    assert actual.kendall_tau == pytest.approx(
        1 - 4 * n_swapped * (n - n_swapped) / (n * (n - 1)), abs=1e-12
    )


def test_kendall_tau_counts_ties_once_when_bands_are_split_recursively(
    spark, configure
):
    configure(BLOCK_ROWS_KEY, 40)
    column_exprs = {
        "a": "round(sin(id), 2)",
        "b": "CASE id % 5 WHEN 0 THEN 0D WHEN 1 THEN -0D ELSE sin(3 * id) + sin(id) END",
    }
    df = derive(spark.range(2000), g="0", **column_exprs)
    actual = kendall_tau(df, ["g"], ["a", "b"], most_cuts=2).first()
    expected = brute_force.kendall_tau(*np.array(to_pandas(df.select("a", "b"))).T)
    assert (actual.n_pairs, actual.kendall_tau) == (
        2000,
        pytest.approx(expected, abs=1e-12),
    )


def test_split_by_size_does_not_materialize_small_groups(spark, configure):
    configure(BLOCK_ROWS_KEY, 100)
    with scratch_scope(spark):
        groups = split_by_size(
            derive(spark.range(2201), g="least(id DIV 100, 20)"), ["g"]
        )
        assert sorted(to_pandas(groups.small).id) == list(range(2000))
        large = to_pandas(groups.large)
        assert sorted(large.id) == list(range(2000, 2201)) and set(large.block) == {
            0,
            1,
            2,
        }
        assert groups.most_blocks == 3 and count_scratch_rows(spark) == 201 + 21


def test_long_neighbour_lists_are_returned_in_bounded_batches():
    n, k = 25_000, 49
    x = np.random.default_rng(0).normal(size=(n, 2))
    all_true = np.ones(n, bool)
    block = pa.table(
        {
            "id": np.arange(n),
            "x": list(x),
            "y": x[:, 0],
            "is_train": all_true,
            "is_scored": all_true,
        }
    )
    queries, batches = zip(
        *search_block({"n_neighbors": k, "metric": "euclidean"}, block)
    )
    assert max(sum(array.nbytes for array in batch) for batch in batches) < 16 << 20
    assert pa.concat_tables(queries)["id"].to_pylist() == list(range(n))
    rows, distances = find_nearest_points(x, x, k, "euclidean")
    np.testing.assert_equal(
        [np.vstack(arrays) for arrays in zip(*batches)], [rows, distances, x[rows, 0]]
    )


def test_svm_smoothed_derivatives_reuse_preallocated_buffers():
    residuals, duals = np.random.default_rng(0).uniform(-1, 1, (2, 2, 3, 50))
    width = np.array([1e-9, 0.1, 2.0])
    buffers = list(np.empty((2, *residuals.shape)))
    duals[..., 0] = np.sign(residuals[..., 0])
    gradients, curvatures = _smoothed_abs_derivatives(residuals, duals, width, *buffers)
    inverse = 1 / np.sqrt(residuals**2 + width[:, None] ** 2)
    assert gradients is buffers[0] and curvatures is buffers[1]
    np.testing.assert_equal(
        [gradients, curvatures],
        [residuals * inverse, np.maximum(1 - duals * gradients, 1e-12) * inverse],
    )
