"""Queries for per-farm power curves and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.outliers import (
    ANY_OUTLIER_FLAG,
    OUTLIER_FLAGS,
    PowerCurves,
    approximate_bin_medians,
    remove_outlier_speeds,
)
from windrow.sources.tables import read_table


def flagged_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind speed, production and the three outlier flags for each hour."""
    hours, settings = _inputs(spark, data_dir)
    return (
        PowerCurves(hours, settings)
        .flag(hours)
        .select("id", "wf", "wspeed", "production", *OUTLIER_FLAGS)
    )


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind speed median, standard deviation and outlier radius for each production bin."""
    return PowerCurves(*_inputs(spark, data_dir)).bins()


def approx_power_curve_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median wind speed of each production bin without sorting."""
    return approximate_bin_medians(*_inputs(spark, data_dir))


def remove_outliers_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flagged rows unless an unflagged row for the same farm has the same wind speed."""
    filtered_df = remove_outlier_speeds(flagged_power_curve(spark, data_dir))
    return filtered_df.selectExpr(
        "id", "wf", "wspeed", "production", f"{ANY_OUTLIER_FLAG} AS flagged"
    )


def outlier_threshold_sweep(
    spark: SparkSession, data_dir: str, frac_std_pcts: Sequence[int] = (80, 90, 95, 100)
) -> DataFrame:
    """Report the hours and production flagged per farm at each radius factor, for tuning the outlier threshold."""
    hours, settings = _inputs(spark, data_dir)
    return PowerCurves(hours, settings).losses(hours, frac_std_pcts)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "farm_hours"), read_table(
        spark, data_dir, "farm_settings"
    )
