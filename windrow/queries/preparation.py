"""Queries that run the data preparation and feature engineering jobs and return their stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.features import BASIC_FEATURES
from windrow.operators.frames import aggregate_by
from windrow.operators.splits import HORIZONS, with_horizons
from windrow.operators.weather import with_valid_time
from windrow.plans.workflow import run_job, start
from windrow.plans.workspace import Run
from windrow.runtime import new_shared_path
from windrow.sources.tables import read_table, read_targets


def eda_long_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in long format for EDA: one row per hour and forecast run, with production."""
    return run_job(
        Run.in_new_workspace(spark, data_dir), "eda_long_export"
    ).workspace.forecast_runs.read()


def prepare_primary_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history for modelling: blend forecasts, fill gaps, split, and remove training outliers."""
    run = run_job(Run.in_new_workspace(spark, data_dir), "prepare_primary_data")
    return run.workspace.evaluation.prepared_hours()


def rerun_one_farm(
    spark: SparkSession, data_dir: str, farm: str = "WF1", horizon: str = "week"
) -> DataFrame:
    """Prepare all farms, rerun one farm with a different horizon, and summarise the stored output."""
    workspace = new_shared_path(spark, "workspace")
    start(spark, "prepare_primary_data", data_dir, workspace)
    rerun = start(
        spark,
        "prepare_primary_data",
        data_dir,
        workspace,
        farm,
        {"split_date": str(HORIZONS[horizon])},
    )
    return aggregate_by(
        rerun.workspace.evaluation.prepared_hours(),
        ["wf", "split"],
        n_rows="count(*)",
        first_time="min(valid_time)",
        last_time="max(valid_time)",
        production_sum="sum(production)",
    )


def prepare_submission_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned history as the training set and the future hours as the test set."""
    run = run_job(Run.in_new_workspace(spark, data_dir), "prepare_submission_data")
    hours = run.workspace.submission.prepared_hours()
    return hours.select(
        "split", "id", "wf", "valid_time", "u", "v", "t", "clct", "production"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic features from the hourly archive and return the stored model input."""
    run = run_job(
        Run.in_new_workspace(spark, data_dir, hours_from="archive"), "build_features"
    )
    return (
        run.workspace.evaluation.model_input(BASIC_FEATURES.names)
        .read()
        .drop("valid_time")
    )


def build_submission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for the full history and the future hours from their CSV export."""
    run = Run.in_new_workspace(spark, data_dir)
    for job in ("prepare_submission_data", "build_submission_features"):
        run_job(run, job)
    model_input = run.workspace.submission.model_input(BASIC_FEATURES.names).read()
    return model_input.select("split", "id", "wf", *BASIC_FEATURES.names, "production")


def inputs_outside_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report future feature values outside the training range of their farm's submission model."""
    run = Run.in_new_workspace(spark, data_dir)
    for job in (
        "prepare_submission_data",
        "build_submission_features",
        "check_submission_inputs",
    ):
        run_job(run, job)
    report = run.workspace.outside_ranges.read()
    return report.select(
        "id", "feature", "wf", "feature_value", "train_min", "train_max", "side"
    )


def split_targets_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each target a split for the day, week and month horizons, using its weather row's timestamp."""
    timestamps = with_valid_time(
        read_table(spark, data_dir, "nwp_train").select("id", "time_text")
    )
    return with_horizons(read_targets(spark, data_dir).join(timestamps, "id")).select(
        "id", "horizon", "split", "production"
    )
