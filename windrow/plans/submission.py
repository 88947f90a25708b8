"""Refit each farm's selected model on all historical data and forecast the future hours."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import time_literal
from windrow.functions.values import all_not_null
from windrow.models.algorithms import ALGORITHMS, Grid, format_candidate
from windrow.models.tuning import ModelSearch
from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.operators.lookup import attach
from windrow.operators.ranges import compute_feature_ranges, outside_ranges
from windrow.operators.scoring import clamp_predictions
from windrow.plans.run_log import log_runs, with_run_ids
from windrow.plans.workspace import Run
from windrow.runtime import run_concurrently, materialise, ship_package
from windrow.sources.forecast_columns import VARIABLES
from windrow.sources.stores import filter_by_farm

# Serialises logged parameters as `name=value;...`. Entries containing a delimiter can't be valid and are dropped.
_LOGGED_PARAMS = """concat_ws(';', transform(
    filter(params, p -> p.param || p.setting NOT RLIKE '[;=]'), p -> p.param || '=' || p.setting))"""


def forecast_future(run: Run) -> None:
    """Write the submission, the refitted models, their cross-validated r2 and the IDs that have no forecast."""
    started_at = datetime.now(UTC)
    options = run.options
    workspace = run.workspace
    features = workspace.submission.stored_features(options)
    input_df = workspace.submission.model_input(features).read(options.farm)
    train_df = input_df.where(
        f"split = 'train' AND {all_not_null([*features, 'production'])}"
    )
    future_df = input_df.where("split = 'test'")

    choices_df, search = run_concurrently(
        run.spark,
        lambda: materialise(choose_models(run)),
        lambda: ModelSearch(
            train_df, ["wf"], features, options.n_folds, options.transform_target
        ),
    )

    def cross_validate() -> DataFrame:
        return materialise(
            aggregate_by(search.score_choices(choices_df), ["wf"], r2="avg(r2)")
        )

    def refit_and_forecast() -> DataFrame:
        models = search.refit(choices_df)
        predictions_df = clamp_predictions(
            models.predict(future_df.where(all_not_null(features)), features)
        )
        modelled_farms_df = choices_df.select("wf", "alg", "run_id").join(
            models.summary(), "wf", "left_semi"
        )
        forecasts_df = attach(
            future_df.select("id", "wf"), modelled_farms_df, ["wf"], "left"
        )
        forecasts_df = materialise(
            forecasts_df.join(
                predictions_df.selectExpr("id", "prediction AS production"),
                "id",
                "left",
            )
        )
        store = workspace.submission.models
        run_concurrently(
            run.spark,
            lambda: store.save(models, options.farm),
            lambda: _write_submission(run, forecasts_df),
        )
        return models.summary()

    cv_scores_df, summary_df = run_concurrently(
        run.spark, cross_validate, refit_and_forecast
    )
    log_runs(
        run,
        with_run_ids(run, summary_df.join(cv_scores_df, "wf"), "submission"),
        features,
        started_at,
    )


def check_inputs(run: Run) -> None:
    """Write each modelled farm's training feature ranges and the future inputs that fall outside them.

    Out-of-range inputs can produce implausible forecasts, but this check modifies neither inputs nor forecasts.
    `wdir` is ignored when the wind has no eastward component, because rounding error determines whether the
    direction is just over 0 or 360 degrees.
    """
    options, workspace = run.options, run.workspace
    features = workspace.submission.stored_features(options)
    expanded_df = workspace.submission.expanded(
        [name for name in features if name not in VARIABLES]
    ).read(options.farm)
    input_df = expanded_df.where(all_not_null(features))
    input_df = (
        derive(input_df, wdir="IF(abs(u) > 1e-9, wdir, NULL)")
        if "wdir" in features
        else input_df
    )
    train_df = input_df.where("split = 'train' AND production IS NOT NULL")
    ranges_df = compute_feature_ranges(
        train_df, ["wf"], features, least_rows=options.n_folds + 1
    )
    modelled_farms_df = (
        run.table("farm_settings")
        if options.model_choice == "configured"
        else choose_models(run)
    )
    workspace.training_ranges.replace(
        ranges_df.join(modelled_farms_df, "wf", "left_semi"), options.farm
    )
    out_of_range_df = outside_ranges(
        input_df.where("split = 'test'"),
        workspace.training_ranges.read(options.farm),
        ["wf"],
        features,
    )
    workspace.outside_ranges.replace(out_of_range_df, options.farm)


def choose_models(run: Run) -> DataFrame:
    """Return each farm's `alg`, `k_best` and `params`, with the `run_id` that the parameters come from, if any."""
    options = run.options
    if options.model_choice == "tuned":
        best_models_df = run.workspace.evaluation.models.load(
            options.farm, options.alg
        ).summary()
        return best_models_df.selectExpr(
            "wf", "alg", "k_best", "params", "bigint(NULL) AS run_id"
        )
    if options.model_choice == "best_logged":
        is_comparable = f"scores.cape IS NOT NULL AND coalesce(split_date = {time_literal(options.last_train_hour)}, true)"
        scored_runs_df = filter_by_farm(run.workspace.runs.read(), options.farm).where(
            is_comparable
        )
        selected_df = top_n_per_group(scored_runs_df, ["wf"], ["scores.cape", "run_id"])
    else:
        finished_runs_df = (
            run.table("model_runs")
            .where("run_status = 'FINISHED'")
            .select("wf", "alg", "run_id", "params")
        )
        latest_runs_df = top_n_per_group(
            finished_runs_df, ["wf", "alg"], ["run_id DESC"]
        )
        selected_df = run.table("farm_settings").join(
            latest_runs_df, ["wf", "alg"], "left"
        )
    choices_df = selected_df.selectExpr(
        "wf", "alg", "k_best", f"{_LOGGED_PARAMS} AS params", "run_id"
    )
    return _with_resolved_params(choices_df, options.grids)


def _with_resolved_params(
    choices_df: DataFrame, grids: Mapping[str, Grid]
) -> DataFrame:
    """Resolve each hyperparameter by precedence: a single-value entry in `grids`, the logged value, the default."""

    def resolve_params(alg: str, logged_params: str) -> str:
        fixed_params = {
            name: values[0]
            for name, values in grids.get(alg, {}).items()
            if len(values) == 1
        }
        return (
            format_candidate(ALGORITHMS[alg].parse(logged_params) | fixed_params)
            if alg in ALGORITHMS
            else logged_params
        )

    @F.pandas_udf("string")
    def resolve_params_udf(algs: pd.Series, params: pd.Series) -> pd.Series:
        return algs.combine(params, resolve_params)

    ship_package(choices_df.sparkSession)
    return choices_df.withColumn("params", resolve_params_udf("alg", "params"))


def _write_submission(run: Run, forecasts_df: DataFrame) -> None:
    workspace, farm = run.workspace, run.options.farm
    submission_df = forecasts_df.where("production IS NOT NULL").withColumnsRenamed(
        {"id": "ID", "production": "Production"}
    )
    missing_df = derive(
        forecasts_df.where("production IS NULL"),
        reason="IF(alg IS NULL, 'no_model', 'missing_weather')",
    )
    run_concurrently(
        run.spark,
        lambda: workspace.forecasts.replace(forecasts_df, farm),
        lambda: workspace.submission_csv.replace(submission_df, farm),
        lambda: workspace.unforecast.replace(missing_df, farm),
    )
