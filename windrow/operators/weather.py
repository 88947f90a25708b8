"""Reshape the wide table of raw forecast runs into long tables and one blended weather series per farm."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.times import parse_time
from windrow.functions.values import clip_negative_to_zero
from windrow.functions.wind import (
    kelvin_to_celsius,
    cyclical_encode,
    wind_speed_at_hub_height,
    wind_direction,
    wind_speed,
)
from windrow.operators.frames import derive, explode_variants
from windrow.operators.gaps import fill_gaps
from windrow.sources.forecast_columns import (
    N_LATE_COLUMNS,
    VARIABLES,
    WEATHER_MODELS,
    group_columns_by_run,
    group_columns_by_variable,
    get_weather_columns,
)

# Series that are three-hourly or have gaps, and the maximum fill distance in rows from a known value.
GAP_FILL_COLUMNS = ("nwp2_u", "nwp2_v", "nwp3_u", "nwp3_v", "nwp3_t", "nwp4_clct")
GAP_LIMIT = 100

# The weather models averaged per variable. Model 4 is excluded from `u` and `v` because it reports near-surface wind.
BLEND_MODELS_BY_VARIABLE = {
    "u": ("1", "2", "3"),
    "v": ("1", "2", "3"),
    "t": ("1", "3"),
    "clct": ("4",),
}

# String columns that label a weather model's observations: the farm, and the day and hour of the run.
RUN_LABELS = ("wf", "fc_day", "run")


def with_valid_time(raw_df: DataFrame) -> DataFrame:
    """Replace `time_text` with the parsed `valid_time`, dropping rows that fail to parse."""
    return (
        derive(raw_df, valid_time=parse_time("time_text"))
        .filter("valid_time IS NOT NULL")
        .drop("time_text")
    )


def filter_invalid_times(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `with_valid_time` drops, unchanged."""
    return raw_df.filter(f"{parse_time('time_text')} IS NULL")


def coalesce_latest_runs(
    raw_df: DataFrame, day_ahead: str = "false", n_late: int = N_LATE_COLUMNS
) -> DataFrame:
    """Coalesce the run columns into `nwp<model>_<variable>` columns, taking the latest non-null value.

    Rows matching the `day_ahead` predicate ignore the last `n_late` columns, which aren't published yet.
    """
    run_columns = get_weather_columns(raw_df.columns)
    late_columns = run_columns[len(run_columns) - n_late :]

    def latest_value_expr(columns: Sequence[str]) -> str:
        exprs = (
            f"IF({day_ahead}, NULL, {name})" if name in late_columns else name
            for name in reversed(columns)
        )
        return f"coalesce({', '.join(exprs)})"

    latest_exprs = (
        f"{latest_value_expr(names)} AS nwp{nwp}_{variable}"
        for (nwp, variable), names in group_columns_by_variable(run_columns).items()
    )
    return raw_df.selectExpr(
        *(name for name in raw_df.columns if name not in run_columns), *latest_exprs
    )


def fill_model_gaps(latest_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolate the series of weather models that don't provide a value for every hour."""
    return fill_gaps(latest_df, keys, GAP_FILL_COLUMNS, GAP_LIMIT).drop("n_filled")


def blend_models(filled_df: DataFrame) -> DataFrame:
    """Replace the per-model columns with their means: `u`, `v`, `t` and `clct`.

    A mean is null if any of its inputs is null. Negative cloud cover is clipped to 0.
    """
    mean_exprs = {
        variable: f"({' + '.join(f'nwp{nwp}_{variable}' for nwp in models)}) / {len(models)}"
        for variable, models in BLEND_MODELS_BY_VARIABLE.items()
    }
    mean_exprs["clct"] = clip_negative_to_zero(mean_exprs["clct"])
    return derive(filled_df, **mean_exprs).drop(
        *(name for name in filled_df.columns if name.startswith("nwp"))
    )


def unpivot_runs(
    raw_df: DataFrame, id_columns: Sequence[str], once_per_variable: bool = False
) -> DataFrame:
    """Unpivot to one row per input row and forecast run, with `nwp`, `fc_day`, `run` and the weather variables.

    Variables that a model doesn't provide are null.
    `once_per_variable` repeats each run for every variable it has, for consumers that depend on that layout.
    """
    variants = [
        {
            **run.labels(),
            **{
                variable: columns.get(variable, "double(NULL)")
                for variable in VARIABLES
            },
        }
        for run, columns in group_columns_by_run(raw_df.columns).items()
        for _ in range(len(columns) if once_per_variable else 1)
    ]
    return explode_variants(raw_df, id_columns, variants)


def get_measure_names(*models: str) -> list[str]:
    """Return the sorted names of the numeric columns: `production` and the variables of the given weather models."""
    return sorted(
        {
            "production",
            *(variable for nwp in models for variable in WEATHER_MODELS[nwp].variables),
        }
    )


def build_observations(
    raw_df: DataFrame,
    targets_df: DataFrame,
    models: Sequence[str] = tuple(WEATHER_MODELS),
) -> DataFrame:
    """Return one row per input row and run of `models`, with `nwp`, `RUN_LABELS` and `get_measure_names` columns."""
    model_columns = [
        name
        for run, names in group_columns_by_run(raw_df.columns).items()
        if run.nwp in models
        for name in names.values()
    ]
    hours_df = raw_df.select("id", "wf", *model_columns).join(targets_df, "id", "left")
    return unpivot_runs(hours_df, ["wf", "production"]).select(
        "nwp", *RUN_LABELS, *get_measure_names(*models)
    )


def unpivot_weather_columns(
    raw_df: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the weather columns into `nwp`, `variable` and `value`, keeping null values."""
    variants = [
        {
            "nwp": f"'{nwp}'",
            "variable": f"'{variable}'",
            "cells": f"array({', '.join(columns)})",
        }
        for (nwp, variable), columns in group_columns_by_variable(
            raw_df.columns
        ).items()
    ]
    return explode_variants(raw_df, id_columns, variants).selectExpr(
        *id_columns, "nwp", "variable", "explode(cells) AS value"
    )


def compute_wind_per_model(
    latest_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Compute wind speed, direction, hub-height speed and temperature per input row and weather model."""
    variants = [
        {"nwp": f"'{nwp}'", "height": str(model.wind_height_m)}
        | {
            name: f"nwp{nwp}_{name}" if name in model.variables else "double(NULL)"
            for name in ("u", "v", "t")
        }
        for nwp, model in WEATHER_MODELS.items()
    ]
    wind_df = derive(
        explode_variants(latest_df, id_columns, variants),
        wvel=wind_speed(),
        wdir=wind_direction(),
        t_celsius=kelvin_to_celsius("t"),
    )
    return derive(
        wind_df,
        **cyclical_encode("wdir", 360),
        wshear=wind_speed_at_hub_height("wvel", "height"),
    ).drop("height", "u", "v", "t")
