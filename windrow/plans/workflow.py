"""Entry point for running a job by name, or the full pipeline from raw tables to the submission."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.frames import derive, aggregate_by
from windrow.plans import (
    backtest,
    features,
    modelling,
    preparation,
    run_log,
    submission,
    sweeps,
    weather_report,
)
from windrow.plans.options import Options
from windrow.plans.workspace import Run, Workspace
from windrow.runtime import scratch_scope

logger = logging.getLogger(__name__)

JOBS: dict[str, Callable[[Run], None]] = {
    "prepare_primary_data": preparation.prepare_for_evaluation,
    "build_features": features.build_for_evaluation,
    "eda_long_export": preparation.export_forecast_runs,
    "weather_model_report": weather_report.report_on_weather_models,
    "model_knn": partial(modelling.tune_and_forecast, algs=["KNN"]),
    "model_mars": partial(modelling.tune_and_forecast, algs=["MARS"]),
    "model_forest": partial(modelling.tune_and_forecast, algs=["RF"]),
    "model_svr": partial(modelling.tune_and_forecast, algs=["SVM"]),
    "model_network": partial(modelling.tune_and_forecast, algs=["ANN"]),
    "prepare_submission_data": preparation.prepare_for_submission,
    "build_submission_features": features.build_for_submission,
    "predict_submission": submission.forecast_future,
    "check_submission_inputs": submission.check_inputs,
    "backtest_submission": backtest.backtest,
    sweeps.HORIZON_SWEEP: sweeps.sweep_horizons,
    sweeps.FEATURE_COUNT_SWEEP: sweeps.sweep_feature_counts,
    "compact_run_log": run_log.compact,
}

ALL_STAGES = "all"
STAGES = (
    "prepare_primary_data",
    "build_features",
    "eda_long_export",
    "model_knn",
    "model_network",
    "prepare_submission_data",
    "build_submission_features",
    "predict_submission",
)


def start(
    spark: SparkSession,
    job: str,
    data_dir: str,
    workspace_dir: str,
    farm: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> Run:
    """Run the named job, or 'all' stages. Option overrides are parsed from strings and validated before any write."""
    run = Run(
        spark, data_dir, Workspace(spark, workspace_dir), Options.parse(overrides or {})
    )
    run = run if farm is None else run.with_options(farm=farm)
    return run_stages(run) if job == ALL_STAGES else run_job(run, job)


def run_job(run: Run, job: str) -> Run:
    """Run one job and clean up its scratch tables."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    start_time = time.monotonic()
    with scratch_scope(run.spark):
        JOBS[job](run)
    logger.info("%s took %.1f s", job, time.monotonic() - start_time)
    return run


def run_stages(run: Run, stop_after: str | None = None) -> Run:
    """Run the stages in order, skipping those finished by an earlier attempt with the same options.

    A stage is recorded only after all its output is written, and every stage overwrites its output, so it is safe to
    retry after a partial write. The submission refits the best models from the KNN stage.
    """
    run = run.with_options(hours_from="prepared", model_choice="tuned", alg="KNN")
    stages = STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
    stage_log = run.workspace.stages
    finished_stages = get_finished_stages(run)
    attempt = stage_log.read().selectExpr("coalesce(max(attempt), 0) + 1").first()[0]

    def record_progress(stage: str | None) -> None:
        params = {"attempt": attempt, "stage": stage, "options": repr(run.options)}
        stage_log.append(
            run.spark.sql(
                "SELECT :attempt AS attempt, string(:stage) AS stage, :options AS options",
                params,
            )
        )

    record_progress(None)
    chained_run = replace(run, chain=_get_first_attempt(run))
    for stage in stages:
        if stage in finished_stages:
            logger.info("%s was finished by attempt %d", stage, finished_stages[stage])
        else:
            run_job(chained_run, stage)
            record_progress(stage)
    return run


def get_finished_stages(run: Run) -> dict[str, int]:
    """Map each finished stage in the current chain to the attempt that finished it."""
    finished_df = run.workspace.stages.read().filter(
        f"attempt >= {_get_first_attempt(run)} AND stage IS NOT NULL"
    )
    return dict(
        aggregate_by(finished_df, ["stage"], attempt="max(attempt)").take(len(STAGES))
    )


def build_stage_report(run: Run) -> DataFrame:
    """Return the output row count (`n_rows`) and the `attempt` that wrote it, per finished `stage` and farm."""
    workspace = run.workspace
    feature_names = run.options.feature_set.names
    output_tables = {
        "prepare_primary_data": workspace.evaluation.weather,
        "build_features": workspace.evaluation.model_input(feature_names),
        "eda_long_export": workspace.forecast_runs,
        "model_knn": workspace.model_output("KNN").predictions,
        "model_network": workspace.model_output("ANN").predictions,
        "prepare_submission_data": workspace.submission.weather,
        "build_submission_features": workspace.submission.model_input(feature_names),
        "predict_submission": workspace.forecasts,
    }
    output_dfs = (
        derive(
            output_tables[stage].read().select("wf"),
            stage=f"'{stage}'",
            attempt=str(attempt),
        )
        for stage, attempt in get_finished_stages(run).items()
    )
    return aggregate_by(
        reduce(DataFrame.unionByName, output_dfs),
        ["stage", "wf"],
        n_rows="count(*)",
        attempt="max(attempt)",
    )


def _get_first_attempt(run: Run) -> int:
    """Return the current chain's first attempt. An attempt with different options invalidates all earlier ones."""
    log_df = run.workspace.stages.read()
    return (
        log_df.filter(log_df.options != repr(run.options))
        .selectExpr("coalesce(max(attempt), 0) + 1")
        .first()[0]
    )
