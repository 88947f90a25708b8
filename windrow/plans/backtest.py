"""Backtest a submission by running the full submission pipeline on a period with known production."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from windrow.functions.statistics import error_metrics
from windrow.functions.times import parse_time, time_literal
from windrow.functions.values import all_not_null
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import attach
from windrow.plans.features import build_for_submission
from windrow.plans.preparation import prepare_history_and_future
from windrow.plans.submission import forecast_future
from windrow.plans.workspace import Run
from windrow.runtime import materialise
from windrow.sources.stores import replace_table
from windrow.sources.tables import read_targets

_SCORE_AGGREGATES = {
    "n_due": "count(*)",
    "n_forecast": "count(forecast)",
    "n_scored": "count(production)",
    "production_sum": "coalesce(sum(production), 0D)",
    "cape": error_metrics(predicted="forecast")["cape"],
    "baseline_cape": error_metrics(predicted="train_mean")["cape"],
}


def backtest(run: Run) -> None:
    """Write and score a trial submission for the hours after the split date, which are held out from training.

    All output goes to the `backtest` subdirectory, so the real submission is not overwritten.
    """
    backtest_run = replace(run, workspace=run.workspace.for_backtest())
    raw_df = run.table("nwp_train")
    is_holdout = (
        f"{parse_time('time_text')} > {time_literal(run.options.last_train_hour)}"
    )
    prepare_history_and_future(
        backtest_run,
        raw_df.filter(f"({is_holdout}) IS NOT TRUE"),
        raw_df.filter(is_holdout),
    )
    build_for_submission(backtest_run)
    forecast_future(backtest_run)

    hours_df = materialise(_load_expected_hours(backtest_run))
    farm_scores_df = derive(
        aggregate_by(hours_df, ["wf"], **_SCORE_AGGREGATES), scope="'farm'"
    )
    fleet_scores_df = derive(
        aggregate_by(hours_df, [], **_SCORE_AGGREGATES), scope="'fleet'", wf="''"
    )
    replace_table(
        farm_scores_df.unionByName(fleet_scores_df).select(
            "scope", "wf", *_SCORE_AGGREGATES
        ),
        f"{backtest_run.workspace.root}/scores",
    )


def compute_backtest_scores(run: Run) -> DataFrame:
    """Read the latest backtest's CAPE per farm and for the fleet, alongside a per-farm training-mean baseline."""
    return run.spark.read.parquet(f"{run.workspace.for_backtest().root}/scores")


def _load_expected_hours(backtest_run: Run) -> DataFrame:
    """Return every holdout hour with its `forecast` from the submission CSV, and `production` if it can be scored."""
    workspace = backtest_run.workspace
    farm = backtest_run.options.farm
    features = backtest_run.options.feature_set.names
    input_df = workspace.submission.model_input(features).read(farm)
    train_df = input_df.filter(
        f"split = 'train' AND {all_not_null([*features, 'production'])}"
    )
    means_df = aggregate_by(train_df, ["wf"], train_mean="avg(production)")
    expected_df = attach(
        input_df.filter("split = 'test'").select("id", "wf"), means_df, ["wf"], "left"
    )
    submission_df = workspace.submission_csv.read(farm).toDF("id", "forecast")
    return expected_df.join(
        submission_df.join(
            read_targets(backtest_run.spark, backtest_run.data_dir), "id", "left"
        ),
        "id",
        "left",
    )
