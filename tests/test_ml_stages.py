"""Tests for fitting, saving and loading a pipeline of the `pyspark.ml` stages."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.brute_force import to_pandas, load_trainable_farms
from tests.compare import assert_same_rows
from windrow.ml import CapeEvaluator, FleetRegressor, WindFeatures
from windrow.operators.splits import is_history
from windrow.sources.tables import read_table


def test_reloaded_pipeline_predictions_match_fitted_pipeline(spark, odd_dir, tmp_path):
    hourly_df = read_table(spark, odd_dir, "farm_hours")
    features = WindFeatures(cyclic=True)
    regressor = FleetRegressor(
        inputCols=features.featureSet().names, alg="MARS", kBest=3
    )
    model = Pipeline(stages=[features, regressor]).fit(hourly_df.where(is_history()))
    holdout_filter = f"NOT {is_history()}"
    model.save(f"{tmp_path}/model")
    forecasts_df = PipelineModel.load(f"{tmp_path}/model").transform(
        hourly_df.where(holdout_filter)
    )
    assert_same_rows(forecasts_df, model.transform(hourly_df.where(holdout_filter)))

    rows = to_pandas(forecasts_df)
    is_predictable = rows.wf.isin(load_trainable_farms(odd_dir)) & rows[
        ["u", "v", "t", "clct"]
    ].notna().all(axis=1)
    assert len(rows) == hourly_df.where(
        holdout_filter
    ).count() and rows.prediction.notna().equals(is_predictable)
    scored = rows.dropna(subset=["prediction", "production"])
    cape = (
        100
        * (scored.prediction - scored.production).abs().sum()
        / scored.production.sum()
    )
    assert CapeEvaluator().evaluate(forecasts_df) == pytest.approx(cape) and cape < 25
