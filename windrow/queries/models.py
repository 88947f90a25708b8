"""Queries for modelling jobs, parameter sweeps and model diagnostics."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.values import finite_or_null, string_array_literal
from windrow.models import diagnostics
from windrow.models.algorithms import CLASSICAL_ALGORITHMS
from windrow.models.fleet import FleetModels, ModelStore
from windrow.models.logistic import OneVsRest
from windrow.models.readable import (
    fit_hinge_terms,
    fit_linear_svr,
    trace_spline_forward_pass,
)
from windrow.models.recipes import encode, fit_preprocessors, build_model_setups
from windrow.models.tuning import ModelSearch
from windrow.operators.experiments import METRICS
from windrow.operators.features import BASIC_FEATURES
from windrow.operators.frames import derive, over_clause
from windrow.operators.scoring import clamp_predictions
from windrow.operators.splits import with_holdout_split
from windrow.plans.backtest import compute_backtest_scores
from windrow.plans.sweeps import FEATURE_COUNT_SWEEP, HORIZON_SWEEP, load_sweep_results
from windrow.plans.workflow import STAGES, run_job, run_stages, build_stage_report
from windrow.plans.workspace import Run
from windrow.queries.inputs import (
    MIN_TRAIN_ROWS,
    complete_hours,
    load_numbered_history,
    filter_trainable_farms,
    load_training_hours,
)
from windrow.runtime import run_concurrently, materialise, new_shared_path
from windrow.sources.stores import replace_table
from windrow.sources.tables import read_table

logger = logging.getLogger(__name__)

EMBEDDING_LENGTH = 64


def model_knn(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the holdout month with a tuned k-NN model per farm. See `Options` for the supported `options`."""
    return _compute_tuned_forecasts(spark, data_dir, "model_knn", "KNN", options)


def model_mars(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the holdout month with tuned adaptive regression splines (MARS) per farm."""
    return _compute_tuned_forecasts(spark, data_dir, "model_mars", "MARS", options)


def model_svr(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the holdout month with a tuned support vector regression (SVR) model per farm."""
    return _compute_tuned_forecasts(spark, data_dir, "model_svr", "SVM", options)


def model_forest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the holdout month with a tuned random forest per farm."""
    return _compute_tuned_forecasts(spark, data_dir, "model_forest", "RF", options)


def model_network(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast the holdout month with a feed-forward network per farm. Predictions are not clamped at zero."""
    return _compute_tuned_forecasts(
        spark, data_dir, "model_network", "ANN", options
    ).drop("params")


def predict_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every future hour with each farm's configured model, refitted on the full cleaned history."""
    run = Run.in_new_workspace(spark, data_dir)
    for job in (
        "prepare_submission_data",
        "build_submission_features",
        "predict_submission",
    ):
        run_job(run, job)
    return run.workspace.forecasts.read()


def backtest_submission(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backtest a submission on the hours after `split_date` and return the per-farm and fleet-wide CAPE."""
    return compute_backtest_scores(
        run_job(Run.in_new_workspace(spark, data_dir, **options), "backtest_submission")
    )


def full_run_with_restart(
    spark: SparkSession, data_dir: str, stop_after: str = STAGES[2]
) -> DataFrame:
    """Run the pipeline through `stop_after`, resume it, and report the rows written per farm by each attempt."""
    run = Run.in_new_workspace(spark, data_dir)
    run_stages(run, stop_after)
    return build_stage_report(run_stages(run))


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores for four tuned algorithms per farm over the day, week and month horizons."""
    results = load_sweep_results(
        run_job(Run.in_new_workspace(spark, data_dir), HORIZON_SWEEP), HORIZON_SWEEP
    )
    return results.select(
        "horizon", "wf", "alg", "n_train", "n_test", *METRICS, "baseline_mae"
    )


def feature_count_sweep_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores for four tuned algorithms per farm using the top 1-2 basic features."""
    return _run_feature_count_sweep(spark, data_dir, k_best=2)


def feature_count_sweep_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores for four tuned algorithms per farm using the top 1-6 cyclic and interaction features."""
    return _run_feature_count_sweep(
        spark, data_dir, k_best=6, cyclic=True, interactions=True
    )


def cross_validate_chosen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fold scores and mean R2 (as a percentage) for each farm's configured algorithm and feature count."""
    configs = derive(read_table(spark, data_dir, "farm_settings"), params="''")
    scores = ModelSearch(
        load_training_hours(spark, data_dir), ["wf"], BASIC_FEATURES.names
    ).score_choices(configs)
    accuracy_expr = f"100 * avg(r2) {over_clause(['wf'])} AS accuracy_pct"
    return scores.selectExpr(
        "wf", "fold", "alg", "n_train", "n_rows AS n_test", "rmse", "r2", accuracy_expr
    )


def fit_configured_models(
    spark: SparkSession, data_dir: str, k_best: int = 2
) -> FleetModels:
    """Fit each farm's configured algorithm with default hyperparameters on the hours before the holdout month."""
    train_df = load_training_hours(spark, data_dir)
    configs = _build_default_configs(train_df, k_best).join(
        read_table(spark, data_dir, "farm_settings").select("wf", "alg"), "wf"
    )
    return FleetModels.fit(
        train_df, build_model_setups(configs, ["wf"]), ["wf"], BASIC_FEATURES.names
    )


def reload_model_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts for four algorithms before and after saving and reloading the models."""
    models = _fit_all_algorithms(spark, data_dir)
    store = ModelStore(spark, new_shared_path(spark, "models"))
    store.save(models)
    reloaded_df, original_df = run_concurrently(
        spark,
        *(
            partial(_predict_holdout, spark, data_dir, m)
            for m in (store.load(), models)
        ),
    )
    return reloaded_df.join(
        original_df.selectExpr("id", "alg", "prediction AS fresh_prediction"),
        ["id", "alg"],
    )


def transformed_target_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four algorithms on transformed production and return holdout forecasts in the original units."""
    return _predict_holdout(
        spark, data_dir, _fit_all_algorithms(spark, data_dir, transform_target=True)
    )


def model_validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error by model complexity for MARS, SVR and random forest, per farm."""
    curves = _compute_curves(spark, data_dir, diagnostics.validation_curve)
    return curves.select(
        "wf", "alg", "step", "param", "setting", "train_rmse", "test_rmse"
    )


def model_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error by training set size for MARS, SVR and random forest."""
    curves = _compute_curves(spark, data_dir, diagnostics.learning_curve)
    return curves.select(
        "wf",
        "alg",
        "step",
        "n_train",
        "train_rmse",
        "train_std",
        "test_rmse",
        "test_std",
    )


def network_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's training and validation errors per epoch, validating on the latest 10% of rows."""
    split_df = with_holdout_split(load_numbered_history(spark, data_dir))
    configs = derive(
        fit_preprocessors(split_df.filter("is_train"), ["wf"], BASIC_FEATURES.names),
        alg="'ANN'",
        k_best="2",
        params="''",
    )
    encoded_df = encode(
        split_df, build_model_setups(configs, ["wf"]), ["wf"], BASIC_FEATURES.names
    ).drop("target")
    return diagnostics.training_history(encoded_df, ["wf"])


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly drop each farm's least important feature and return the cross-validated CAPE at each step."""
    return diagnostics.eliminate_features(
        load_numbered_history(spark, data_dir), ["wf"], BASIC_FEATURES.names
    )


def spline_power_curve(
    spark: SparkSession, data_dir: str, max_terms: int = 24
) -> DataFrame:
    """Fit each farm's power curve as a small, interpretable set of hinge terms in wind speed."""
    return fit_hinge_terms(
        filter_trainable_farms(load_training_hours(spark, data_dir)),
        ["wf"],
        "wspeed",
        "production",
        max_terms,
    )


def mars_term_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the terms added by each farm's MARS forward pass over all features, until the fit stops improving."""
    return trace_spline_forward_pass(
        filter_trainable_farms(load_training_hours(spark, data_dir)),
        ["wf"],
        BASIC_FEATURES.names,
        "production",
    )


def linear_svr_fit(
    spark: SparkSession, data_dir: str, cost: float = 5.0, epsilon: float = 0.01
) -> DataFrame:
    """Fit a linear SVR of production on standardised wind speed and direction for each farm."""
    train_df = filter_trainable_farms(load_training_hours(spark, data_dir))
    return fit_linear_svr(
        train_df, ["wf"], ["wspeed", "wdir"], "production", cost, epsilon
    )


def one_vs_rest_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on labelled embeddings, classify a 20% holdout, save the weights and append the accuracy to a log."""
    is_valid_embedding = f"size(embedding) = {EMBEDDING_LENGTH} AND forall(embedding, value -> {finite_or_null('value')} IS NOT NULL)"
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        f"label IS NOT NULL AND {is_valid_embedding}"
    )
    embeddings = embeddings.selectExpr(
        "vec_id", "label", "embedding AS x", "vec_id % 5 != 0 AS is_train"
    )
    model = OneVsRest.fit(embeddings.filter("is_train"), EMBEDDING_LENGTH)
    predictions = materialise(
        model.classify(embeddings.filter("NOT is_train")).drop("x", "is_train")
    )
    n_test, accuracy = predictions.selectExpr(
        "count(*)", "coalesce(avg(int(predicted = label)), 0)"
    ).first()

    output_dir = model_dir or new_shared_path(spark, "classifier")
    replace_table(model.to_table(spark), f"{output_dir}/weights")
    log_entry = spark.sql(
        f"SELECT current_timestamp() AS logged_at, {n_test}L AS n_test, {accuracy}D AS accuracy"
    )
    log_entry.write.mode("append").parquet(f"{output_dir}/accuracy")
    logger.info("accuracy %.4f on %d held-out rows", accuracy, n_test)
    return derive(predictions, accuracy=f"{accuracy}D")


def _compute_tuned_forecasts(
    spark: SparkSession, data_dir: str, job: str, alg: str, options: dict
) -> DataFrame:
    run = run_job(
        Run.in_new_workspace(spark, data_dir, hours_from="archive", **options), job
    )
    forecasts = run.workspace.model_output(alg).predictions.read()
    return forecasts.select(
        "id", "wf", "production", "prediction", "features", "params"
    )


def _run_feature_count_sweep(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    run = run_job(
        Run.in_new_workspace(spark, data_dir, hours_from="archive", **options),
        FEATURE_COUNT_SWEEP,
    )
    results = load_sweep_results(run, FEATURE_COUNT_SWEEP)
    return results.select(
        "wf", "alg", "k_best", "features", "n_test", *METRICS, "baseline_mae"
    )


def _build_default_configs(train_df: DataFrame, k_best: int = 2) -> DataFrame:
    """Build model configs with default hyperparameters for farms with enough training rows."""
    preprocessors = fit_preprocessors(train_df, ["wf"], BASIC_FEATURES.names).filter(
        f"n_train >= {MIN_TRAIN_ROWS}"
    )
    return derive(preprocessors, k_best=str(k_best), params="''")


def _fit_all_algorithms(
    spark: SparkSession, data_dir: str, transform_target: bool = False
) -> FleetModels:
    train_df = load_training_hours(spark, data_dir)
    setups = build_model_setups(
        derive(
            _build_default_configs(train_df),
            alg=f"explode({string_array_literal(CLASSICAL_ALGORITHMS)})",
        ),
        ["wf"],
        transform_target,
    )
    return FleetModels.fit(train_df, setups, ["wf"], BASIC_FEATURES.names)


def _predict_holdout(
    spark: SparkSession, data_dir: str, models: FleetModels
) -> DataFrame:
    holdout_df = complete_hours(spark, data_dir).filter("split = 'test'")
    forecasts = clamp_predictions(
        models.predict(holdout_df, BASIC_FEATURES.names, keep=["production"])
    )
    return forecasts.select("id", "alg", "wf", "production", "prediction")


def _compute_curves(spark: SparkSession, data_dir: str, curve_fn) -> DataFrame:
    """Run `curve_fn` for MARS, SVR and random forest on each farm's two most informative features."""
    history = load_numbered_history(spark, data_dir)
    setups = build_model_setups(
        derive(_build_default_configs(history), alg="string(NULL)"), ["wf"]
    )
    encoded_df = encode(history, setups, ["wf"], BASIC_FEATURES.names).drop("target")

    def compute_curve(alg: str) -> DataFrame:
        return derive(curve_fn(encoded_df, ["wf"], alg), alg=f"'{alg}'")

    curves = run_concurrently(
        spark, *(partial(compute_curve, alg) for alg in ("MARS", "SVM", "RF"))
    )
    return reduce(DataFrame.unionByName, curves)
