"""Tune algorithms per farm and forecast the holdout period with the best models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from windrow.functions.times import time_literal
from windrow.functions.values import all_not_null
from windrow.models.diagnostics import (
    fold_errors,
    learning_curve,
    training_history,
    validation_curve,
)
from windrow.models.fleet import FleetModels
from windrow.models.recipes import encode
from windrow.models.tuning import ModelSearch, select_best_candidates
from windrow.operators.frames import derive
from windrow.operators.lookup import LookupTable
from windrow.operators.scoring import clamp_predictions, error_lines, score
from windrow.operators.splits import with_holdout_split, with_split
from windrow.plans.features import load_archive_hours
from windrow.plans.run_log import log_runs, with_run_ids
from windrow.plans.workspace import Run
from windrow.runtime import run_concurrently, materialise
from windrow.sources.stores import FarmPartitionedTable


def tune_and_forecast(run: Run, algs: Sequence[str]) -> None:
    """Grid-search each algorithm per farm, refit the best candidates on all training rows, and forecast the test rows.

    Writes the scores of every candidate and fold, the models, the forecasts, and the residuals and error lines of both
    splits. Each best model is recorded in the run log, and its reports reference that `run_id`. Negative forecasts are
    clipped to 0, except for the ANN; residuals are computed from unclipped predictions.
    """
    started_at = datetime.now(UTC)
    options = run.options
    rows, features = model_input(run)
    search = ModelSearch(
        rows.filter("split = 'train'"),
        ["wf"],
        features,
        options.n_folds,
        options.transform_target,
    )
    results = run_concurrently(
        run.spark,
        *(partial(_evaluate_algorithm, run, alg, search, rows) for alg in algs),
    )
    log_runs(run, reduce(DataFrame.unionByName, results), features, started_at)


def model_input(run: Run) -> tuple[DataFrame, list[str]]:
    """Return the train and test rows with non-null features and production, along with the feature names."""
    options = run.options
    tables = run.workspace.evaluation
    if options.hours_from == "archive":
        rows = options.feature_set.expand(load_archive_hours(run))
        features = options.feature_set.names
    else:
        features = tables.stored_features(options)
        rows = tables.model_input(features).read(options.farm)
        rows = with_split(rows, options.split_date) if options.split_date else rows
    return rows.filter(all_not_null([*features, "production"])), features


def _evaluate_algorithm(
    run: Run, alg: str, search: ModelSearch, rows: DataFrame
) -> DataFrame:
    """Tune one algorithm, write its output, and return the model summaries and test scores for the run log."""
    options = run.options
    output = run.workspace.model_output(alg)
    farm = run.options.farm
    trials = search.with_feature_counts(options.feature_counts)
    fold_scores_df = materialise(
        search.score_candidates(alg, options.grid(alg), trials)
    )
    models = search.refit(
        select_best_candidates(fold_scores_df, ["wf"], options.refit_metric)
    )
    predictions_df = models.predict(
        rows, search.features, keep=["split", "valid_time", "production"]
    )
    predictions_df = materialise(
        predictions_df.select(
            "wf", "id", "split", "valid_time", "production", "prediction"
        )
    )
    forecasts_df = (
        predictions_df if alg == "ANN" else clamp_predictions(predictions_df)
    ).filter("split = 'test'")

    summary_df = models.summary()
    if options.split_date or options.hours_from == "archive":
        summary_df = derive(
            summary_df, split_date=time_literal(options.last_train_hour)
        )
    summary_lookup = LookupTable(with_run_ids(run, summary_df, "evaluation"), ["wf"])
    residuals_df = derive(
        predictions_df, fitted="prediction", residual="prediction - production"
    )
    run_concurrently(
        run.spark,
        lambda: run.workspace.evaluation.models.save(models, farm, [alg]),
        lambda: output.fold_scores.replace(fold_scores_df, farm),
        lambda: output.predictions.replace(summary_lookup.attach(forecasts_df), farm),
        lambda: output.residuals.replace(summary_lookup.attach(residuals_df), farm),
        lambda: output.error_lines.replace(
            summary_lookup.attach(error_lines(predictions_df, ["wf", "split"])), farm
        ),
    )
    if options.diagnostics:
        _write_diagnostics(run, alg, search, models, summary_lookup)
    return summary_lookup.table.join(
        score(forecasts_df, ["wf"]).withColumnRenamed("n_rows", "n_test"), "wf", "left"
    )


def _write_diagnostics(
    run: Run,
    alg: str,
    search: ModelSearch,
    models: FleetModels,
    summary_lookup: LookupTable,
) -> None:
    """Write diagnostic curves for each farm's best model.

    The model's transform, its features and any hyperparameters that a curve doesn't vary are held fixed.
    """
    output = run.workspace.model_output(alg)
    n_folds = run.options.n_folds
    encoded_df = encode(search.history, models.setups, ["wf"], search.features)
    numbered_df = materialise(
        encoded_df.select(
            "wf", "params", "id", "row_no", "n_rows", "x", "y", "target", "production"
        )
    )
    curve_builders = {
        output.fold_errors: partial(fold_errors, numbered_df, alg=alg, n_folds=n_folds),
        output.validation_curve: partial(
            validation_curve, numbered_df, alg=alg, n_folds=n_folds
        ),
        output.learning_curve: partial(learning_curve, numbered_df, alg=alg),
    }
    if alg == "ANN":
        curve_builders[output.training_history] = partial(
            training_history, with_holdout_split(numbered_df)
        )

    def write_curve(
        table: FarmPartitionedTable, builder: Callable[[list[str]], DataFrame]
    ) -> None:
        curve_df = builder(["wf", "params"]).join(
            summary_lookup.table.select("wf", "features", "run_id"), "wf"
        )
        table.replace(curve_df, run.options.farm)

    run_concurrently(
        run.spark,
        *(
            partial(write_curve, table, builder)
            for table, builder in curve_builders.items()
        ),
    )
