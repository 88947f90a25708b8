"""Data for model diagnostic plots: validation and learning curves, training history and feature elimination."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from windrow.functions.values import string_array_literal
from windrow.models.algorithms import ALGORITHMS, Grid
from windrow.models.forest import RandomForestLearner
from windrow.models.grid_scores import score_grid, score_grids, score_learning_curve
from windrow.models.learner import ModelPart
from windrow.models.recipes import encode, fit_preprocessors, build_model_setups
from windrow.models.training import describe_models, fit_models
from windrow.operators.blocks import Columns
from windrow.operators.frames import derive, max_count, over_clause, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.operators.splits import (
    N_FOLDS,
    with_expanding_folds,
    with_learning_curve_subsets,
    with_kfold_splits,
)
from windrow.runtime import estimate_task_count

# Per algorithm, the hyper-parameter that controls model complexity and the values to sweep in a validation curve.
COMPLEXITY_PARAMS = {
    "KNN": ("n_neighbors", list(range(1, 50, 2))),
    "MARS": ("max_terms", list(range(1, 500, 30))),
    "RF": ("min_samples_leaf", np.logspace(-4, 0, 20).tolist()),
    "SVM": ("epsilon", np.logspace(-5, 0, 12).tolist()),
    "ANN": ("epochs", list(range(10, 101, 10))),
}

# Training set sizes to benchmark, in thousandths, and the minimum row count that keeps the smallest one non-empty.
BENCHMARK_SIZES = (100, 325, 550, 775, 1000)
MIN_BENCHMARK_ROWS = 20

_CURVE_AGGREGATES = {
    "train_rmse": "avg(IF(is_train, rmse, NULL))",
    "train_std": "stddev_pop(IF(is_train, rmse, NULL))",
    "test_rmse": "avg(IF(is_train, NULL, rmse))",
    "test_std": "stddev_pop(IF(is_train, NULL, rmse))",
    "fit_seconds": "avg(fit_seconds)",
}


def fold_errors(
    numbered: DataFrame, keys: Sequence[str], alg: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return train and test RMSE per expanding fold, in the same layout as the other curves with the fold as `step`."""
    folds_df = derive(with_expanding_folds(numbered, n_folds), is_scored="true")
    return aggregate_by(
        derive(score_grid(folds_df, [*keys, "fold"], alg, {}), step="fold"),
        [*keys, "step"],
        **_CURVE_AGGREGATES,
    )


def validation_curve(
    numbered: DataFrame, keys: Sequence[str], alg: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute train and test RMSE for each `step` of the complexity hyper-parameter `param`.

    Reports the mean and standard deviation across expanding folds. `numbered` holds examples with `row_no` and
    `n_rows` columns.
    """
    param, param_values = COMPLEXITY_PARAMS[alg]
    folds_df = derive(with_expanding_folds(numbered, n_folds), is_scored="true")
    scores_df = score_grid(
        folds_df, [*keys, "fold"], alg, {param: param_values}
    ).withColumnRenamed("candidate", "step")
    setting_expr = f"array({', '.join(f'{value}D' for value in param_values)})[step]"
    return derive(
        aggregate_by(scores_df, [*keys, "step"], **_CURVE_AGGREGATES),
        param=f"'{param}'",
        setting=setting_expr,
    )


def learning_curve(
    numbered: DataFrame,
    keys: Sequence[str],
    alg: str,
    settings: Grid | None = None,
    n_steps: int = 10,
) -> DataFrame:
    """Compute the `validation_curve` metrics over ten test blocks, for each `step` of training set size `n_train`."""
    # A large farm is concentrated in a few partitions, so repartition across all tasks before replicating its rows.
    repartitioned_df = numbered.repartition(estimate_task_count(numbered), "id")
    subsets_df = derive(
        with_learning_curve_subsets(repartitioned_df, n_steps=n_steps), is_scored="true"
    )
    scores_df = score_learning_curve(
        subsets_df, [*keys, "fold"], alg, settings or {}, n_steps
    )
    return aggregate_by(
        scores_df,
        [*keys, "step"],
        n_train="max(IF(is_train, n_rows, NULL))",
        **_CURVE_AGGREGATES,
    )


def benchmark_fits(
    numbered: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    algs: Sequence[str],
    n_folds: int = 5,
) -> DataFrame:
    """Measure fit time and R2 per `alg`, `step` of `BENCHMARK_SIZES` and k-fold cross-validation `fold`.

    Returns `n_train`, `fit_seconds`, `train_r2` and `test_r2`. A fit covers the power transform, selecting two
    features and training the regressor with default hyper-parameters. Fit time is summed over all contributing tasks,
    regardless of dataset size, and excludes scoring, shuffles and wait time.
    """
    group_keys = [*keys, "fold", "size"]
    max_rows = max_count(numbered, "n_rows")
    repartitioned_df = numbered.filter(f"n_rows >= {MIN_BENCHMARK_ROWS}").repartition(
        estimate_task_count(numbered), "id"
    )
    exploded_df = with_kfold_splits(repartitioned_df, n_folds).selectExpr(
        "*", f"posexplode(array{BENCHMARK_SIZES}) AS (size, share)"
    )
    subsets_df = derive(
        exploded_df.filter("NOT is_train OR place < share * n_common DIV 1000"),
        is_scored="true",
    )
    preprocessors_df = fit_preprocessors(
        subsets_df.filter("is_train"), group_keys, features, max_rows, timed=True
    )
    setups_df = build_model_setups(
        derive(preprocessors_df, alg="string(NULL)", k_best="2", params="''"),
        group_keys,
    )
    examples_df = encode(subsets_df, setups_df, group_keys, features).drop("target")
    metrics_df = aggregate_by(
        score_grids(examples_df, group_keys, {alg: {} for alg in algs}, max_rows),
        [*group_keys, "alg"],
        fit_seconds="max(fit_seconds)",
        train_r2="max(IF(is_train, r2, NULL))",
        test_r2="max(IF(is_train, NULL, r2))",
    )
    timings_df = derive(
        metrics_df.join(preprocessors_df, group_keys),
        step="size",
        fit_seconds="fit_seconds + seconds",
    )
    return timings_df.select(
        *keys, "alg", "step", "fold", "n_train", "fit_seconds", "train_r2", "test_r2"
    )


def training_history(
    examples: DataFrame, keys: Sequence[str], n_epochs: int = 100
) -> DataFrame:
    """Return the neural network's MSE and MAE per `epoch`, for the training (`is_train`) and validation rows."""
    scores_df = score_grid(
        derive(examples, is_scored="true"),
        keys,
        "ANN",
        {"epochs": range(1, n_epochs + 1)},
    )
    return aggregate_by(
        derive(scores_df, epoch="candidate + 1"),
        [*keys, "epoch"],
        n_fit="max(IF(is_train, n_rows, NULL))",
        n_validation="max(IF(is_train, NULL, n_rows))",
        loss="max(IF(is_train, rmse * rmse, NULL))",
        mae="max(IF(is_train, mae, NULL))",
        val_loss="max(IF(is_train, NULL, rmse * rmse))",
        val_mae="max(IF(is_train, NULL, mae))",
    )


def eliminate_features(
    numbered: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run recursive feature elimination per training set by random forest importance, cross-validating every stage.

    The elimination order ranks the features, so all stages are prefixes of one list and are scored in one query plan.
    Returns `n_features`, `features`, `dropped` (the next feature eliminated), `cv_cape` and `is_best`.
    """
    features_sql = ", ".join(f"double({name})" for name in features)
    raw_df = derive(
        numbered.filter(f"n_rows > {n_folds}"),
        raw=f"array({features_sql})",
        y="production",
    )
    rf_candidates = ALGORITHMS["RF"].candidates({})
    max_rows = max_count(numbered, "n_rows")

    def find_least_important(part: ModelPart) -> Columns:
        return {"weakest": [int(part["importance"].astype(np.float32).argmin())]}

    def top_features_expr(count: str | int) -> str:
        return f"transform(slice(ranked, 1, {count}), position -> raw[position])"

    ranking = LookupTable(
        derive(
            raw_df.select(*keys).distinct(), ranked=f"sequence(0, {len(features) - 1})"
        ),
        keys,
    )
    for count in range(len(features), 1, -1):
        examples_df = derive(ranking.attach(raw_df), x=top_features_expr(count))
        models_df = fit_models(
            examples_df,
            keys,
            lambda _key, profile: RandomForestLearner(rf_candidates, profile),
            max_rows,
        )
        least_important_df = describe_models(
            models_df, keys, find_least_important, "weakest int"
        ).join(ranking.table, list(keys))
        reranked_expr = f"array_insert(array_remove(ranked, ranked[weakest]), {count}, ranked[weakest])"
        ranking = LookupTable(
            least_important_df.selectExpr(*keys, f"{reranked_expr} AS ranked"), keys
        )

    stages_df = derive(
        ranking.attach(raw_df), n_features=f"explode(sequence(1, {len(features)}))"
    )
    folds_df = derive(
        with_expanding_folds(
            derive(stages_df, x=top_features_expr("n_features")), n_folds
        ),
        is_scored="NOT is_train",
    )
    scores_df = score_grid(folds_df, [*keys, "n_features", "fold"], "RF", {}, max_rows)
    names_expr = (
        f"transform(ranked, position -> {string_array_literal(features)}[position])"
    )
    mean_scores_df = aggregate_by(
        scores_df, [*keys, "n_features"], cv_cape="round(avg(cape), 9)"
    )
    return mean_scores_df.join(ranking.table, list(keys)).selectExpr(
        *keys,
        "n_features",
        f"array_sort(slice({names_expr}, 1, n_features)) AS features",
        f"IF(n_features > 1, {names_expr}[n_features - 1], NULL) AS dropped",
        "cv_cape",
        f"row_number() {over_clause(keys, 'cv_cape NULLS LAST', 'n_features')} = 1 AS is_best",
    )
