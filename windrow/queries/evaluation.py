"""Evaluation queries for stored forecasts, logged training runs and logged grid searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import experiments, scoring
from windrow.operators.splits import with_horizons
from windrow.operators.weather import with_valid_time
from windrow.queries.inputs import complete_hours
from windrow.sources.tables import read_table, read_targets

_BATCH_KEYS = ["batch_id", "wf", "alg"]


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R2 and CAPE for each stored forecast batch, clamping negative predictions to 0."""
    return scoring.score(
        scoring.clamp_predictions(_load_forecasts_with_actuals(spark, data_dir)),
        _BATCH_KEYS,
    )


def prediction_error_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bias per batch: residual mean and standard deviation, and a linear fit of predictions on actuals."""
    return scoring.error_lines(
        _load_forecasts_with_actuals(spark, data_dir), _BATCH_KEYS
    ).drop("r2")


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of residuals against predictions for each farm and algorithm."""
    return scoring.compute_residual_grid(
        _load_forecasts_with_actuals(spark, data_dir), ["wf", "alg"]
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of each algorithm's latest forecast and the actual production, for plotting."""
    hours = with_valid_time(
        read_table(spark, data_dir, "nwp_train").select("id", "wf", "time_text")
    )
    forecasts = read_table(spark, data_dir, "stored_forecasts")
    return scoring.build_forecast_series(
        forecasts, hours, read_targets(spark, data_dir)
    )


def baseline_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a baseline that predicts each farm's mean training production, per horizon."""
    hours = with_horizons(
        complete_hours(spark, data_dir).select("wf", "valid_time", "production")
    )
    return scoring.score_mean_forecast(hours, ["horizon", "wf"])


def best_model_per_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged run per farm and split date, with the runner-up from a different algorithm."""
    return experiments.select_best_runs(read_table(spark, data_dir, "model_runs"))


def compare_logged_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare algorithms, feature sets and feature counts across all farms, per split date."""
    return experiments.compare_setups(read_table(spark, data_dir, "model_runs"))


def selected_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how often they were selected in the logged runs."""
    return experiments.feature_popularity(read_table(spark, data_dir, "model_runs"))


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fold scores and rank the candidates of each logged grid search, per metric."""
    ranked = experiments.rank_candidates(read_table(spark, data_dir, "cv_scores"))
    return ranked.select(
        "search_id", "candidate", "metric", "n_folds", "mean_score", "std_score", "rank"
    )


def cv_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate per logged grid search and metric, flagging the one chosen for refitting."""
    return experiments.select_winning_candidates(
        read_table(spark, data_dir, "cv_scores")
    )


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = (
        read_table(spark, data_dir, "stored_forecasts").drop("written_at").distinct()
    )
    return scoring.with_actuals(forecasts, read_targets(spark, data_dir))
