"""Compare algorithms across horizons and feature counts.

Farms, horizons and feature counts are grouping keys in a single plan rather than loop iterations. Each algorithm's
results are logged as soon as it finishes, so a sweep restarted with the same options skips trials already logged.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from windrow.functions.times import time_literal
from windrow.functions.values import all_not_null
from windrow.models.algorithms import CLASSICAL_ALGORITHMS
from windrow.models.fleet import MODEL_ID_COLUMNS
from windrow.models.tuning import ModelSearch, select_best_candidates
from windrow.operators.frames import derive, explode_variants
from windrow.operators.scoring import clamp_predictions, score, score_mean_forecast
from windrow.operators.splits import HORIZONS, with_horizons
from windrow.operators.weather import with_valid_time
from windrow.plans.modelling import model_input
from windrow.plans.preparation import clean_hours, select_available_runs
from windrow.plans.run_log import (
    get_feature_set_name,
    log_runs,
    with_options,
    with_run_ids,
)
from windrow.plans.workspace import Run
from windrow.runtime import run_concurrently, materialise
from windrow.sources.tables import read_targets

HORIZON_SWEEP = "horizon_sweep"
FEATURE_COUNT_SWEEP = "feature_count_sweep"

_DATASET_KEYS = ["split_date", "wf"]


def sweep_horizons(run: Run, algs: Sequence[str] = CLASSICAL_ALGORITHMS) -> None:
    """Prepare the raw history for the day, week and month horizons, and tune every algorithm on each."""
    split_df = with_horizons(with_valid_time(run.table("nwp_train"))).drop("horizon")
    latest_df = select_available_runs(split_df).join(
        read_targets(run.spark, run.data_dir), "id"
    )
    hourly_df = clean_hours(
        latest_df,
        run.table("farm_settings"),
        _DATASET_KEYS,
        run.options.outlier_removal,
    ).hours
    feature_set = run.options.feature_set
    input_df = materialise(
        feature_set.expand(hourly_df).filter(
            all_not_null([*feature_set.names, "production"])
        )
    )
    _run_sweep(
        run, HORIZON_SWEEP, input_df, feature_set.names, algs, [run.options.k_best]
    )


def sweep_feature_counts(run: Run, algs: Sequence[str] = CLASSICAL_ALGORITHMS) -> None:
    """Tune every algorithm on the top k features, for k from 1 to `k_best`."""
    input_df, features = model_input(
        run.with_options(split_date=run.options.last_train_hour)
    )
    input_df = materialise(
        derive(input_df, split_date=time_literal(run.options.last_train_hour))
    )
    _run_sweep(
        run,
        FEATURE_COUNT_SWEEP,
        input_df,
        features,
        algs,
        range(1, run.options.k_best + 1),
    )


def load_sweep_results(run: Run, job: str) -> DataFrame:
    """Return the logged sweep runs that match this run's options, with `horizon` and one column per score."""
    horizon_cases = " ".join(
        f"WHEN {time_literal(date)} THEN '{name}'" for name, date in HORIZONS.items()
    )
    runs_df = with_options(run, run.workspace.runs.read(), "wanted").filter(
        f"job = '{job}' AND options = wanted"
    )
    runs_df = runs_df.drop("wanted").select("*", "scores.*")
    return derive(
        runs_df,
        horizon=f"CASE split_date {horizon_cases} END",
        features="selected_features",
    )


def _run_sweep(
    run: Run,
    job: str,
    input_df: DataFrame,
    features: Sequence[str],
    algs: Sequence[str],
    feature_counts: Sequence[int],
) -> None:
    started_at = datetime.now(UTC)
    options = run.options
    baselines_df = score_mean_forecast(input_df, _DATASET_KEYS, clamp=False).filter(
        f"n_train > {options.n_folds}"
    )
    trials = [
        {"alg": f"'{alg}'", "k_best": str(count)}
        for alg in algs
        for count in feature_counts
    ]
    trials_df = explode_variants(
        baselines_df, [*_DATASET_KEYS, "n_test", "mae AS baseline_mae"], trials
    )
    finished_df = load_sweep_results(run, job).filter(
        f"feature_set = '{get_feature_set_name(features)}'"
    )
    pending_df = materialise(
        trials_df.join(finished_df, [*_DATASET_KEYS, "alg", "k_best"], "left_anti")
    )
    pending_algs = pending_df.selectExpr("collect_set(alg)").first()[0]
    if not pending_algs:
        return
    search = ModelSearch(
        input_df.filter("split = 'train'"),
        _DATASET_KEYS,
        features,
        options.n_folds,
        options.transform_target,
    )
    write_lock = threading.Lock()

    def run_algorithm(alg: str) -> None:
        alg_trials_df = pending_df.filter(f"alg = '{alg}'")
        fold_scores_df = search.score_candidates(alg, options.grid(alg), alg_trials_df)
        models = search.refit(
            select_best_candidates(
                fold_scores_df, [*_DATASET_KEYS, "k_best"], options.refit_metric
            )
        )
        forecasts_df = clamp_predictions(
            models.predict(
                input_df.filter("split = 'test'"), features, keep=["production"]
            )
        )
        scores_df = score(forecasts_df, [*_DATASET_KEYS, *MODEL_ID_COLUMNS]).join(
            models.summary(), [*_DATASET_KEYS, *MODEL_ID_COLUMNS]
        )
        results_df = materialise(
            scores_df.join(alg_trials_df, [*_DATASET_KEYS, "alg", "k_best"])
        )
        with write_lock:
            log_runs(run, with_run_ids(run, results_df, job), features, started_at)

    run_concurrently(run.spark, *(partial(run_algorithm, alg) for alg in pending_algs))
