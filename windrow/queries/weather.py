"""Queries that consolidate raw forecast runs into weather time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.gaps import fill_gaps
from windrow.operators.weather import (
    fill_model_gaps,
    coalesce_latest_runs,
    compute_wind_per_model,
    with_valid_time,
)
from windrow.sources.forecast_columns import VARIABLES
from windrow.sources.tables import read_table


def newest_run_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available value per weather model and variable for each raw row."""
    return coalesce_latest_runs(
        read_table(spark, data_dir, "nwp_train").drop("time_text")
    )


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest runs, interpolating by time the gaps left by three-hourly or interrupted models."""
    return fill_model_gaps(
        coalesce_latest_runs(with_valid_time(read_table(spark, data_dir, "nwp_train"))),
        ["wf"],
    )


def fill_short_gaps(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """Fill only the short gaps in the weather columns of the hourly archive."""
    return fill_gaps(
        read_table(spark, data_dir, "farm_hours").drop("production"),
        ["wf"],
        VARIABLES,
        limit,
    )


def wind_variables_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind speed, direction, hub-height speed and temperature in Celsius per raw row and weather model."""
    wind = compute_wind_per_model(newest_run_weather(spark, data_dir), ["id", "wf"])
    return wind.select(
        "id", "nwp", "wf", "wvel", "wdir", "wdir_sin", "wdir_cos", "wshear", "t_celsius"
    )
