"""Score forecasts against metered production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.statistics import error_metrics, has_multiple_values
from windrow.functions.values import clip_negative_to_zero
from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.operators.lookup import attach

NEWEST_FIRST = ("written_at DESC", "batch_id DESC")


def with_actuals(forecasts_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join forecasts to targets on `id`, keeping rows where both `prediction` and `production` are non-null."""
    return forecasts_df.filter("prediction IS NOT NULL").join(
        targets_df.filter("production IS NOT NULL"), "id"
    )


def clamp_predictions(df: DataFrame) -> DataFrame:
    """Clip negative predictions to 0, since a farm should never be forecast to consume power."""
    return derive(df, prediction=clip_negative_to_zero("prediction"))


def score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `rmse`, `mae`, `r2` and `cape` of `prediction` against `production` per group."""
    return aggregate_by(df, keys, n_rows="count(*)", **error_metrics())


def error_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the residual mean and std, r2, and the least-squares fit of prediction on production per group."""
    slope_expr = f"IF({has_multiple_values('production')}, try_divide(covar_pop(prediction, production), var_pop(production)), NULL)"
    return aggregate_by(
        df,
        keys,
        n_rows="count(*)",
        mean_residual="avg(prediction - production)",
        std_residual="stddev_pop(prediction - production)",
        r2=error_metrics()["r2"],
        slope=slope_expr,
        intercept=f"avg(prediction) - {slope_expr} * avg(production)",
    )


def compute_residual_grid(
    df: DataFrame, keys: Sequence[str], bin_width: float = 0.5
) -> DataFrame:
    """Build a 2D histogram of prediction and residual, with `n_rows` and `share` of the group per non-empty bin."""
    binned_df = derive(
        df,
        prediction_bin=f"floor(prediction / {bin_width}D)",
        residual_bin=f"floor((prediction - production) / {bin_width}D)",
    )
    counts_df = aggregate_by(
        binned_df, [*keys, "prediction_bin", "residual_bin"], n_rows="count(*)"
    )
    totals_df = aggregate_by(counts_df, keys, total="sum(n_rows)")
    return derive(counts_df.join(totals_df, list(keys)), share="n_rows / total").drop(
        "total"
    )


def build_forecast_series(
    forecasts_df: DataFrame, hours_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return the latest forecast per algorithm and hour as `estimate`, with `valid_time` and `actual`, if known."""
    latest_df = top_n_per_group(forecasts_df, ["id", "alg"], NEWEST_FIRST).select(
        "alg", "id", "prediction"
    )
    joined_df = (
        clamp_predictions(latest_df)
        .join(hours_df.select("id", "wf", "valid_time"), "id")
        .join(targets_df, "id", "left")
    )
    return joined_df.selectExpr(
        "alg",
        "id",
        "wf",
        "valid_time",
        "production AS actual",
        "prediction AS estimate",
        "prediction - production AS residual",
    )


def score_mean_forecast(
    df: DataFrame, keys: Sequence[str], clamp: bool = True
) -> DataFrame:
    """Score each group's training mean as a baseline `forecast` on its test rows. `clamp` clips negative means to 0."""
    forecast_expr = (
        clip_negative_to_zero("avg(production)") if clamp else "avg(production)"
    )
    means_df = aggregate_by(
        df.filter("split = 'train'"), keys, n_train="count(*)", forecast=forecast_expr
    )
    test_df = attach(df.filter("split = 'test'"), means_df, keys)
    metrics = error_metrics(predicted="forecast")
    return aggregate_by(
        test_df,
        keys,
        n_train="max(n_train)",
        n_test="count(*)",
        forecast="max(forecast)",
        **metrics,
    )
