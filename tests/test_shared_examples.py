"""Tests that examples are encoded with codegen-friendly expressions and shuffled once for all algorithms."""

from __future__ import annotations

import pytest

from windrow.models.algorithms import CLASSICAL_ALGORITHMS
from windrow.models.diagnostics import benchmark_fits
from windrow.models.grid_scores import score_grid, score_grids
from windrow.models.recipes import SETUP_FIELDS, encode
from windrow.operators.frames import derive
from windrow.runtime import BLOCK_ROWS_KEY


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_encode_handles_varying_feature_counts_without_higher_order_functions(spark):
    input_transforms = [("b", 1.0, 1.0, 2.0), ("a", 2.0, 0.0, 0.0)]
    setups_df = spark.createDataFrame(
        [(0, "RF", k, "", 9, input_transforms[:k], None) for k in (0, 1, 5)],
        f"g int, {SETUP_FIELDS}",
    )
    encoded_df = encode(
        derive(spark.range(1), g="int(id)", a="id + 2", b="id - 3"),
        setups_df,
        ["g"],
        ["a", "b"],
    )
    assert encoded_df.columns == [
        "g",
        "id",
        "a",
        "b",
        "alg",
        "k_best",
        "params",
        "target",
        "x",
    ]
    assert dict(encoded_df.select("k_best", "x").collect()) == {
        0: [],
        1: [-2.0],
        5: [-2.0, 4.0],
    }
    assert "lambda" not in get_optimized_plan(encoded_df)


def test_benchmark_fits_runs_all_algorithms_in_one_grouped_map(spark):
    df = derive(spark.range(40), a="sin(id)", b="id % 7", production="id / 9")
    df = derive(df, g="id DIV 40", row_no="id", n_rows="40")
    timings_df = benchmark_fits(df, ["g"], ["a", "b"], CLASSICAL_ALGORITHMS)
    assert get_optimized_plan(timings_df).count("FlatMapGroupsInArrow") == 1
    assert dict(
        timings_df.filter("fit_seconds > 0").groupBy("alg").count().collect()
    ) == dict.fromkeys(CLASSICAL_ALGORITHMS, 25)


def test_joint_scoring_matches_per_algorithm_scoring_for_small_and_large_groups(
    spark, configure
):
    df = derive(
        spark.range(400),
        g="id < 60",
        x="array(sin(id), cos(3 * id))",
        y="sin(id) + id % 3",
    )
    df = derive(df, is_train="id % 4 > 0", is_scored="true")
    grids = {"KNN": {"n_neighbors": [1, 3]}, "RF": {"max_depth": [2]}}

    def collect_rmse(scores_df) -> dict:
        return {
            (row.g, row.alg, row.candidate, row.is_train): row.rmse
            for row in scores_df.collect()
        }

    per_algorithm_rmse = [
        collect_rmse(derive(score_grid(df, ["g"], alg, grid), alg=f"'{alg}'"))
        for alg, grid in grids.items()
    ]
    configure(BLOCK_ROWS_KEY, 200)
    assert collect_rmse(score_grids(df, ["g"], grids)) == pytest.approx(
        per_algorithm_rmse[0] | per_algorithm_rmse[1]
    )
