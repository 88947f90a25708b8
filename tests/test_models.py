"""Tests for the modelling queries: result completeness, holdout accuracy, and parity with brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import (
    FEATURES,
    load_complete_hours,
    to_pandas,
    load_trainable_farms,
)
from tests.compare import Case, assert_same_rows, with_query_result, run_sql
from windrow.models.algorithms import ALGORITHMS, CLASSICAL_ALGORITHMS, format_grid
from windrow.models.diagnostics import eliminate_features
from windrow.models.fleet import FleetModels
from windrow.models.grid_scores import score_learning_curve
from windrow.models.recipes import fit_preprocessors, build_model_setups
from windrow.operators.frames import derive
from windrow.queries import models
from windrow.queries.preparation_sql import (
    BUILD_SUBMISSION_FEATURES,
    PREPARE_PRIMARY_DATA,
)
from windrow.runtime import BLOCK_ROWS_KEY, BROADCAST_BYTES_KEY

TUNED_MODEL_QUERIES = {
    "KNN": models.model_knn,
    "MARS": models.model_mars,
    "RF": models.model_forest,
    "SVM": models.model_svr,
}

# Parameter grids that train in few passes, and score tolerances that allow for differences in summation order.
SMALL_GRIDS = {
    "KNN": {"n_neighbors": [1, 4]},
    "MARS": {"max_terms": [1, 3]},
    "RF": {"n_estimators": [3], "max_features": [1], "max_depth": [1, 2]},
    "ANN": {"epochs": [1, 2]},
}
TOLERANCES = {"KNN": 1e-9, "MARS": 1e-9, "RF": 1e-9, "ANN": 1e-5}


def assert_forecasts_beat_the_mean(
    forecasts: pd.DataFrame, data_dir: str, ratio: float = 0.7
) -> None:
    farms = load_trainable_farms(data_dir)
    test_df = load_complete_hours(data_dir, "test")
    expected = test_df[test_df.wf.isin(farms)].sort_values("id")[
        ["id", "wf", "production"]
    ]
    assert (
        forecasts.sort_values("id")[list(expected)].values.tolist()
        == expected.values.tolist()
    )
    assert np.isfinite(forecasts.prediction).all()
    means = {
        wf: farm_df.production.mean()
        for wf, farm_df in farms.items()
        if len(farm_df) >= 200
    }
    large_farms_df = forecasts[forecasts.wf.isin(means)]
    baseline_error = (
        (large_farms_df.wf.map(means) - large_farms_df.production).abs().sum()
    )
    assert (
        large_farms_df.prediction - large_farms_df.production
    ).abs().sum() < ratio * baseline_error


@pytest.mark.parametrize(
    "alg, result",
    [(alg, Case(query, "odd_dir")) for alg, query in TUNED_MODEL_QUERIES.items()],
    ids=list(TUNED_MODEL_QUERIES),
    indirect=["result"],
)
def test_tuned_models_beat_baseline_on_holdout_month(result, odd_dir, alg):
    forecasts = result.to_pandas()
    assert_forecasts_beat_the_mean(forecasts, odd_dir)
    assert (forecasts.prediction >= 0).all() and set(forecasts.params) <= set(
        format_grid(ALGORITHMS[alg].grid)
    )
    assert all(
        len(names) == 2 and names[0] < names[1] and set(names) < set(FEATURES)
        for names in forecasts.features
    )
    assert set(forecasts.params[forecasts.wf == "idle"]) == {
        format_grid(ALGORITHMS[alg].grid)[0]
    }


@with_query_result(models.model_network, "medium_dir")
def test_network_beats_baseline_on_holdout_month(result, medium_dir):
    assert_forecasts_beat_the_mean(result.to_pandas(), medium_dir)


@pytest.mark.parametrize(
    "result",
    [
        Case(
            models.reload_model_and_predict, "odd_dir", ((BLOCK_ROWS_KEY, block_rows),)
        )
        for block_rows in (50_000, 19)
    ],
    ids=["one_block", "many_blocks"],
    indirect=True,
)
def test_predictions_are_unchanged_after_save_and_load(result, odd_dir):
    forecasts = result.to_pandas()
    np.testing.assert_allclose(
        forecasts.prediction, forecasts.fresh_prediction, rtol=0, atol=1e-9
    )
    for alg in CLASSICAL_ALGORITHMS:
        assert_forecasts_beat_the_mean(forecasts[forecasts.alg == alg], odd_dir)


@pytest.mark.parametrize("alg, grid", SMALL_GRIDS.items(), ids=list(SMALL_GRIDS))
def test_distributed_learning_curve_matches_single_task(spark, configure, alg, grid):
    examples_df = derive(
        spark.range(900),
        wf="IF(id % 10 = 0, 'small', 'large')",
        x="array(sin(id), cos(3 * id) + IF(id > 500, 3, 0))",
        y="5 + 4 * sin(id)",
        is_train="id < 700",
        is_scored="true",
        first_step="IF(id < 700, int(id DIV 250) + 1, 1)",
    )
    expected = (
        score_learning_curve(examples_df, ["wf"], alg, grid, 3)
        .drop("fit_seconds")
        .toArrow()
    )
    configure(BLOCK_ROWS_KEY, 300)
    configure(BROADCAST_BYTES_KEY, 0 if alg == "RF" else 1 << 24)
    assert_same_rows(
        score_learning_curve(examples_df, ["wf"], alg, grid, 3).drop("fit_seconds"),
        expected,
        TOLERANCES[alg],
    )


def test_feature_selection_picks_most_informative_features(spark):
    feature_exprs = {name: f"xxhash64(id, '{name}') / pow(2, 63)" for name in "abcde"}
    df = derive(spark.range(1200), wf="IF(id < 600, 'east', 'west')", **feature_exprs)
    df = derive(df, production="IF(wf = 'east', 3 * d * d + b, 2 * e + a)")
    preprocessors_df = derive(
        fit_preprocessors(df, ["wf"], list(feature_exprs)),
        alg="'KNN'",
        k_best="2",
        params="''",
    )
    fleet = FleetModels.fit(
        df, build_model_setups(preprocessors_df, ["wf"]), ["wf"], list(feature_exprs)
    )
    assert dict(fleet.summary().select("wf", "features").collect()) == {
        "east": ["b", "d"],
        "west": ["a", "e"],
    }


def test_feature_elimination_finds_interaction_on_large_farm(spark, configure):
    configure(BLOCK_ROWS_KEY, 45_000)
    feature_exprs = {name: f"xxhash64(id, '{name}') / pow(2, 63)" for name in "abcdef"}
    df = derive(
        spark.range(50_000), wf="'large'", row_no="id", n_rows="50000L", **feature_exprs
    )
    stages = eliminate_features(
        derive(df, production="5 + 4 * c * f"), ["wf"], list(feature_exprs), n_folds=2
    ).collect()
    assert [stage.features for stage in stages if stage.n_features == 2] == [["c", "f"]]


@with_query_result(models.transformed_target_forecast, "medium_dir")
def test_transformed_target_forecasts_are_on_original_scale(result, medium_dir):
    forecasts = result.to_pandas()
    for alg in CLASSICAL_ALGORITHMS:
        assert_forecasts_beat_the_mean(forecasts[forecasts.alg == alg], medium_dir)


@with_query_result(models.cross_validate_chosen_model, "odd_dir")
def test_configured_models_are_cross_validated(result, odd_dir):
    scores = result.to_pandas().sort_values(["wf", "fold"])
    farms = load_trainable_farms(odd_dir)
    assert set(scores.wf) == set(farms) - {"unlisted"}
    for wf, folds in scores.groupby("wf"):
        n = len(farms[wf])
        assert list(folds.n_train) == [
            n - (6 - fold) * (n // 7) for fold in range(6)
        ] and set(folds.n_test) == {n // 7}
        np.testing.assert_allclose(folds.accuracy_pct, 100 * folds.r2.mean())
    assert (
        scores.r2[scores.wf == "WF1"].iloc[-1] > 0.3
        and scores.r2[scores.wf == "stuck"].isna().all()
    )


@with_query_result(models.model_validation_curves, "odd_dir")
def test_validation_curves_start_at_mean_baseline_and_improve(result, odd_dir):
    curves = result.to_pandas()
    farms = load_trainable_farms(odd_dir)
    assert (curves.alg.value_counts() / len(farms)).to_dict() == {
        "RF": 20,
        "MARS": 17,
        "SVM": 12,
    }
    assert np.isfinite(curves[["train_rmse", "test_rmse"]]).all(axis=None)
    y = farms["WF1"].production.to_numpy()
    farm_curves = curves[curves.wf == "WF1"]
    fold_bounds = [len(y) - (6 - fold) * (len(y) // 7) for fold in range(7)]
    baseline_rmse = np.mean(
        [
            np.sqrt(np.mean((y[a:b] - y[:a].mean()) ** 2))
            for a, b in zip(fold_bounds, fold_bounds[1:])
        ]
    )
    assert farm_curves.query(
        "alg == 'MARS' and step == 0"
    ).test_rmse.item() == pytest.approx(baseline_rmse)
    assert (farm_curves.groupby("alg").test_rmse.min() < 0.8 * baseline_rmse).all()


@with_query_result(models.model_learning_curves, "odd_dir")
def test_more_training_data_reduces_error_for_every_algorithm(result, odd_dir):
    curves = result.to_pandas()
    assert len(curves) == 30 * len(load_trainable_farms(odd_dir, 20))
    errors = curves[curves.wf == "WF1"].pivot(
        index="step", columns="alg", values="test_rmse"
    )
    assert (errors.loc[10] < errors.loc[1]).all()


@with_query_result(models.network_training_history, "odd_dir")
def test_network_loss_decreases_over_epochs(result, odd_dir):
    history = result.to_pandas()
    farms = load_trainable_farms(odd_dir)
    row_counts = history.wf.map({wf: len(farm_df) for wf, farm_df in farms.items()})
    assert len(history) == 100 * len(farms)
    assert (history.n_fit == 9 * row_counts // 10).all() and (
        history.n_fit + history.n_validation == row_counts
    ).all()
    assert (history.mae**2 <= history.loss + 1e-12).all() and (
        history.val_mae**2 <= history.val_loss + 1e-12
    ).all()
    loss = history[history.wf == "WF1"].set_index("epoch").loss
    assert loss[100] < min(loss[1], farms["WF1"].production.var() / 2)


@with_query_result(models.recursive_feature_elimination, "odd_dir")
def test_feature_elimination_retains_wind_speed(result, odd_dir):
    stages = result.to_pandas().sort_values("n_features", ascending=False)
    assert set(stages.wf) == set(load_trainable_farms(odd_dir))
    for _, farm_stages in stages.groupby("wf"):
        remaining = set(FEATURES)
        for stage in farm_stages.itertuples():
            assert (
                list(stage.features) == sorted(remaining)
                and len(remaining) == stage.n_features
            )
            remaining -= {stage.dropped}
        assert list(farm_stages.n_features[farm_stages.is_best]) == [
            farm_stages.sort_values(["cv_cape", "n_features"]).n_features.iloc[0]
        ]
    assert list(stages[stages.wf == "WF1"].features.iloc[-1]) == ["wspeed"]


@pytest.mark.parametrize(
    "tables, block_rows", [("medium_dir", 50_000), ("odd_dir", 50)]
)
def test_spline_power_curves_are_fully_pruned_least_squares_fits(
    spark, request, configure, tables, block_rows
):
    configure(BLOCK_ROWS_KEY, block_rows)
    farms = load_trainable_farms(request.getfixturevalue(tables))
    curves = to_pandas(
        models.spline_power_curve(spark, request.getfixturevalue(tables))
    ).sort_values("term")
    assert set(curves.wf) == set(farms)
    spline_error = linear_error = 0
    for wf, terms in curves.groupby("wf"):
        x = farms[wf].wspeed.to_numpy()
        y = farms[wf].production.to_numpy()
        hinges = terms.iloc[1:]
        assert (
            list(terms.term) == list(range(len(terms)))
            and terms.kind.iloc[0] == "intercept"
            and len(terms) <= 24
        )
        assert hinges.sort_values(["knot", "kind"]).term.is_monotonic_increasing
        assert hinges.knot.between(x.min(), x.max()).all() and (
            np.ptp(y) > 0 or hinges.empty
        )
        signs = np.where(hinges.kind == "above", 1, -1)
        design = np.column_stack(
            [
                np.ones(len(x)),
                np.maximum(signs * (x[:, None] - hinges.knot.to_numpy()), 0),
            ]
        )
        error = ((design @ terms.coefficient - y) ** 2).sum()
        assert (error, terms.gcv.iloc[0]) == pytest.approx(
            _least_squares_error_and_gcv(design, y), abs=1e-9
        )
        for dropped_term in range(1, len(terms)):
            assert _least_squares_error_and_gcv(np.delete(design, dropped_term, 1), y)[
                1
            ] >= terms.gcv.iloc[0] * (1 - 1e-9)
        if len(x) >= 200:
            spline_error = spline_error + error
            linear_error = (
                linear_error
                + _least_squares_error_and_gcv(np.column_stack([design[:, 0], x]), y)[0]
            )
    assert spline_error < 0.95 * linear_error


@pytest.mark.parametrize(
    "result, tables",
    [
        (Case(models.mars_term_growth, tables), tables)
        for tables in ("odd_dir", "small_dir")
    ],
    indirect=["result"],
)
def test_mars_forward_steps_are_least_squares_fits_no_worse_than_quartile_knots(
    request, result, tables
):
    farms = {
        wf: farm_df
        for wf, farm_df in load_trainable_farms(request.getfixturevalue(tables)).items()
        if np.ptp(farm_df.production)
    }
    forward_steps = result.to_pandas().sort_values("step")
    assert set(forward_steps.wf) == set(farms) and forward_steps.step.max() > 12
    for wf, steps in forward_steps.groupby("wf"):
        x = {name: farms[wf][name].to_numpy(float) for name in FEATURES}
        y = farms[wf].production.to_numpy()
        assert list((steps.gain < 0.001) | (steps.r2 > 0.999)) == [False] * (
            len(steps) - 1
        ) + [True]
        assert list(steps.step) == list(range(1, len(steps) + 1))
        np.testing.assert_allclose(steps.gain.cumsum(), steps.r2, atol=1e-6)
        terms, parents = [np.ones(len(y))], {(0, None): (None, np.ones(len(y)))}
        for step in steps.itertuples():
            if len(y) >= 200 and step.step % 8 == 1:
                for parent_feature, parent in parents.values():
                    for name in set(FEATURES) - {parent_feature}:
                        for knot in np.quantile(x[name], [0.25, 0.5, 0.75]):
                            assert (
                                _explained_variance(
                                    [*terms, *_hinge_pair(parent, x[name], knot)], y
                                )
                                <= step.r2 + 1e-6
                            )
            parent_feature, parent = parents[
                step.parent_step, step.parent_side if step.parent_step else None
            ]
            assert (
                parent_feature != step.feature
                and x[step.feature].min() <= step.knot <= x[step.feature].max()
            )
            terms += _hinge_pair(parent, x[step.feature], step.knot)
            assert step.r2 == pytest.approx(_explained_variance(terms, y), abs=1e-6)
            if not step.parent_step:
                parents |= {
                    (step.step, side): (step.feature, term)
                    for side, term in zip(("above", "below"), terms[-2:])
                }


def _hinge_pair(parent: np.ndarray, x: np.ndarray, knot: float) -> list[np.ndarray]:
    return [parent * np.maximum(x - knot, 0), parent * np.maximum(knot - x, 0)]


def _explained_variance(terms: list[np.ndarray], y: np.ndarray) -> float:
    design = np.column_stack([term / (np.linalg.norm(term) or 1) for term in terms])
    return 1 - (design @ np.linalg.lstsq(design, y, rcond=1e-11)[0] - y).var() / y.var()


def _least_squares_error_and_gcv(
    design: np.ndarray, y: np.ndarray
) -> tuple[float, float]:
    error = ((design @ np.linalg.lstsq(design, y)[0] - y) ** 2).sum()
    n, k = design.shape
    assert k + 3 * (k - 1) / 2 < n
    return error, error / (n * (1 - (k + 3 * (k - 1) / 2) / n) ** 2)


def test_linear_svr_objective_is_near_optimal(spark, odd_dir):
    farms = load_trainable_farms(odd_dir)
    fits = models.linear_svr_fit(spark, odd_dir).collect()
    assert {fit.wf: fit.n_rows for fit in fits} == {
        wf: len(farm_df) for wf, farm_df in farms.items()
    }
    for fit in fits:
        x = farms[fit.wf][["wspeed", "wdir"]].to_numpy()
        y = farms[fit.wf].production.to_numpy()
        svr_args = (x - x.mean(0)) / x.std(0), y, 5, 0.01
        objective = brute_force.svr_objective(
            np.array([fit.w_wspeed, fit.w_wdir]), fit.intercept, *svr_args
        )
        assert fit.objective == pytest.approx(objective, abs=1e-9)
        assert objective <= 1.01 * brute_force.min_svr_objective(*svr_args) + 0.01


def test_classifier_matches_reference_gradient_descent(spark, odd_dir, tmp_path):
    valid_filter = "label IS NOT NULL AND list_count(embedding) = 64 AND isfinite(list_sum(embedding))"
    df = run_sql(
        f"SELECT * FROM embeddings WHERE {valid_filter} ORDER BY vec_id", odd_dir
    ).to_pandas()
    x = np.column_stack([np.ones(len(df)), np.stack(df.embedding)])
    is_train = (df.vec_id % 5 != 0).to_numpy()
    labels = np.unique(df.label[is_train])
    weights = np.zeros((65, len(labels)))
    for _ in range(100):
        residuals = 1 / (1 + np.exp(-x[is_train] @ weights)) - (
            df.label[is_train].to_numpy()[:, None] == labels
        )
        weights -= x[is_train].T @ residuals / is_train.sum()
    probabilities = 1 / (1 + np.exp(-x[~is_train] @ weights))

    actual = to_pandas(
        models.one_vs_rest_classifier(spark, odd_dir, str(tmp_path))
    ).sort_values("vec_id")
    assert list(actual.vec_id) == list(df.vec_id[~is_train]) and list(
        actual.predicted
    ) == list(labels[probabilities.argmax(1)])
    np.testing.assert_allclose(actual.probability, probabilities.max(1), rtol=1e-10)
    np.testing.assert_allclose(
        actual.accuracy, (actual.label == actual.predicted).mean()
    )
    np.testing.assert_allclose(
        np.stack(pd.read_parquet(tmp_path / "weights").sort_values("label").weights),
        weights.T,
    )
    assert list(pd.read_parquet(tmp_path / "accuracy").accuracy) == [
        actual.accuracy.iloc[0]
    ]


@with_query_result(models.predict_submission, "odd_dir")
def test_submission_covers_every_forecast_hour(result, odd_dir):
    df = run_sql(BUILD_SUBMISSION_FEATURES, odd_dir).to_pandas()
    train_counts = df[df.split == "train"].dropna().wf.value_counts()
    selected_models = run_sql(
        """SELECT wf, alg, max(run_id) FILTER (run_status = 'FINISHED') AS run_id
           FROM farm_settings LEFT JOIN model_runs USING (wf, alg) GROUP BY ALL""",
        odd_dir,
    ).to_pandas()
    expected = df[df.split == "test"].merge(
        selected_models[selected_models.wf.isin(train_counts.index[train_counts >= 7])],
        how="left",
    )
    expected = expected.sort_values("id", ignore_index=True)
    actual = result.to_pandas().sort_values("id", ignore_index=True)
    compare_cols = ["id", "wf", "alg", "run_id"]
    assert (
        actual[compare_cols].fillna(-1).values.tolist()
        == expected[compare_cols].fillna(-1).values.tolist()
    )
    assert actual.production.isna().equals(
        expected[["alg", *FEATURES]].isna().any(axis=1)
    )
    assert (
        actual.production.min() >= 0
        and actual.production[actual.wf == "WF1"].corr(expected.wspeed) > 0.5
    )


@pytest.mark.parametrize(
    "result, most",
    [
        (Case(models.feature_count_sweep_basic, "odd_dir"), 2),
        (Case(models.feature_count_sweep_cyclic, "odd_dir"), 6),
    ],
    indirect=["result"],
)
def test_feature_count_sweeps_use_nested_feature_sets(result, odd_dir, most):
    runs = result.to_pandas().sort_values("k_best")
    assert (
        set(runs.wf) == set(load_trainable_farms(odd_dir)) - {"retired"}
        and len(runs) == runs.wf.nunique() * 4 * most
    )
    for _, model_runs in runs.groupby(["wf", "alg"]):
        feature_sets = [set(names) for names in model_runs.features]
        assert len(feature_sets[0]) == 1 and all(
            subset < superset
            for subset, superset in zip(feature_sets, feature_sets[1:])
        )
    large_farm_runs = runs[runs.wf == "WF1"]
    assert (large_farm_runs.mae < large_farm_runs.baseline_mae).all()


@with_query_result(models.horizon_sweep, "medium_dir")
def test_horizon_sweep_prepares_each_horizon_independently(result, medium_dir):
    runs = result.to_pandas()
    row_counts = (
        run_sql(PREPARE_PRIMARY_DATA, medium_dir)
        .to_pandas()
        .dropna()
        .groupby(["wf", "split"])
        .size()
        .unstack()
    )
    expected = row_counts.query("train >= 7 and test > 0")[["train", "test"]]
    assert (
        set(runs.horizon) == {"day", "week", "month"}
        and not runs.duplicated(["horizon", "wf", "alg"]).any()
    )
    for alg in CLASSICAL_ALGORITHMS:
        month_runs = (
            runs[(runs.alg == alg) & (runs.horizon == "month")]
            .set_index("wf")
            .sort_index()
        )
        np.testing.assert_array_equal(month_runs[["n_train", "n_test"]], expected)
        large_farm_runs = month_runs[month_runs.n_train >= 200]
        assert large_farm_runs.mae.mean() < 0.7 * large_farm_runs.baseline_mae.mean()
