"""Prepare raw weather forecasts for modelling and exploratory analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from windrow.functions.times import format_time
from windrow.operators.frames import derive
from windrow.operators.outliers import (
    PowerCurves,
    remove_outlier_rows,
    remove_outlier_speeds,
)
from windrow.operators.splits import with_split
from windrow.operators.weather import (
    blend_models,
    fill_model_gaps,
    coalesce_latest_runs,
    unpivot_runs,
    filter_invalid_times,
    with_valid_time,
)
from windrow.plans.workspace import Run, PipelineTables
from windrow.runtime import run_concurrently, materialise, session_settings
from windrow.sources.tables import read_targets

# With one open writer per farm, a task can skip the sort by farm, which spills after the rows are unpivoted.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 64}


class PreparedData(NamedTuple):
    """Cleaned hourly rows for both splits, and all training rows with their outlier flags."""

    hours: DataFrame
    power_curve: DataFrame


def select_available_runs(raw_df: DataFrame) -> DataFrame:
    """Select each weather model's latest run. Requires `split`: test rows use only runs published a day ahead."""
    return coalesce_latest_runs(raw_df, day_ahead="split = 'test'")


def clean_hours(
    latest_df: DataFrame,
    settings_df: DataFrame,
    keys: Sequence[str] = ("wf",),
    outlier_removal: str = "by_row",
) -> PreparedData:
    """Impute missing values, blend the weather models and drop the training outliers.

    To prevent test data leakage, values are imputed within each split and power curves use only training rows.
    """
    blended_df = materialise(blend_models(fill_model_gaps(latest_df, [*keys, "split"])))
    train_df = blended_df.filter("split = 'train'")
    flagged_df = materialise(PowerCurves(train_df, settings_df, keys).flag(train_df))
    inliers_df = (
        remove_outlier_rows(flagged_df)
        if outlier_removal == "by_row"
        else remove_outlier_speeds(flagged_df, keys)
    )
    return PreparedData(
        inliers_df.select(*blended_df.columns).unionByName(
            blended_df.filter("split = 'test'")
        ),
        flagged_df,
    )


def prepare_for_evaluation(run: Run) -> None:
    """Clean the historical data and export it as train and test sets, divided at the split date."""
    raw_df = run.table("nwp_train")
    split_df = with_split(with_valid_time(raw_df), run.options.last_train_hour)
    latest_df = select_available_runs(split_df).join(
        read_targets(run.spark, run.data_dir), "id"
    )
    _export_prepared_data(
        run,
        run.workspace.evaluation,
        latest_df,
        {"nwp_train": raw_df},
        has_target="true",
    )


def prepare_for_submission(run: Run) -> None:
    """Clean and export all historical data as the train set, and the future hours as the test set."""
    prepare_history_and_future(run, run.table("nwp_train"), run.table("nwp_test"))


def prepare_history_and_future(
    run: Run, history_df: DataFrame, future_df: DataFrame
) -> None:
    """Export the submission train and test sets from raw weather tables. Only `history_df` is joined to targets."""
    train_df = select_available_runs(
        derive(with_valid_time(history_df), split="'train'")
    )
    test_df = select_available_runs(derive(with_valid_time(future_df), split="'test'"))
    latest_df = train_df.join(read_targets(run.spark, run.data_dir), "id").unionByName(
        test_df, allowMissingColumns=True
    )
    raw_tables = {"nwp_train": history_df, "nwp_test": future_df}
    _export_prepared_data(
        run,
        run.workspace.submission,
        latest_df,
        raw_tables,
        has_target="split = 'train'",
    )


def export_forecast_runs(run: Run) -> None:
    """Export the history for exploration as gzipped CSV, one row per hour and forecast run, including production."""
    raw_df = run.table("nwp_train")
    workspace = run.workspace
    farm = run.options.farm
    hourly_df = with_valid_time(raw_df).join(
        read_targets(run.spark, run.data_dir), "id", "left"
    )

    def to_long_format(wide_df: DataFrame) -> DataFrame:
        """Unpivot the runs, formatting shared columns first so they are converted once per hour, not once per run."""
        formatted_df = derive(
            wide_df,
            valid_time=format_time("valid_time"),
            production="string(production)",
        )
        return unpivot_runs(
            formatted_df, ["farm", "id", "wf", "valid_time", "production"]
        )

    workspace.unexplored.replace(filter_invalid_times(raw_df), farm)
    with session_settings(run.spark, _CONCURRENT_WRITER_CONF):
        workspace.forecast_runs.replace(hourly_df, farm, expand=to_long_format)


def _export_prepared_data(
    run: Run,
    tables: PipelineTables,
    latest_df: DataFrame,
    raw_tables: Mapping[str, DataFrame],
    has_target: str,
) -> None:
    farm = run.options.farm
    invalid_time_dfs = (
        derive(filter_invalid_times(df), source=f"'{name}'")
        for name, df in raw_tables.items()
    )
    prepared, _ = run_concurrently(
        run.spark,
        lambda: clean_hours(
            latest_df,
            run.table("farm_settings"),
            outlier_removal=run.options.outlier_removal,
        ),
        lambda: tables.quarantine.replace(
            reduce(DataFrame.unionByName, invalid_time_dfs), farm
        ),
    )
    run_concurrently(
        run.spark,
        lambda: tables.weather.replace(prepared.hours, farm),
        lambda: tables.targets.replace(prepared.hours.filter(has_target), farm),
        lambda: tables.power_curve.replace(prepared.power_curve, farm),
    )
