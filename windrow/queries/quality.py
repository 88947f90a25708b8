"""Data quality queries: completeness, consistency and imputation accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import missing
from windrow.operators.frames import aggregate_by
from windrow.operators.gaps import METHODS
from windrow.operators.imputation import (
    compare_methods,
    compute_imputation_errors,
    impute_with_splines,
    impute_from_neighbours,
)
from windrow.operators.ordering import number_rows
from windrow.operators.splits import sample_rows
from windrow.operators.weather import coalesce_latest_runs, with_valid_time
from windrow.queries.inputs import MEASURES
from windrow.sources.forecast_columns import WEATHER_COLUMNS
from windrow.sources.tables import read_table

# Masking every seventh and every tenth value of a series produces gaps of both one and two rows.
PERIODIC_MASK_CONDITION = "((row_no + 1) % 7 = 0 OR (row_no + 1) % 10 = 0)"


def missing_share_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per raw weather column, for the train and test tables."""
    train_rates, test_rates = (
        missing.missing_rates(
            read_table(spark, data_dir, f"nwp_{source}"), WEATHER_COLUMNS
        ).selectExpr(f"'{source}' AS source", "*")
        for source in ("train", "test")
    )
    return train_rates.unionByName(test_rates)


def missing_share_by_farm_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per farm and forecast run, to identify each farm's reliable runs."""
    rates = missing.missing_rates_by_run(
        read_table(spark, data_dir, "nwp_train"), ["wf"]
    )
    return rates.select(
        "wf", "nwp", "fc_day", "run", "n_rows", "u_pct", "v_pct", "t_pct", "clct_pct"
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing value in the hourly archive."""
    return missing.list_missing_cells(
        read_table(spark, data_dir, "farm_hours"), MEASURES, ["id", "wf", "valid_time"]
    )


def first_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per farm, the raw rows that contain a weather column's first missing value."""
    first_missing = missing.find_first_missing_rows(
        read_table(spark, data_dir, "nwp_train"), ["wf"], WEATHER_COLUMNS
    )
    return first_missing.select("id", "wf", "row_no", "n_columns", "first_column")


def repeated_farm_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per farm and report whether their values conflict."""
    return missing.find_duplicate_timestamps(
        read_table(spark, data_dir, "farm_hours"), ["wf"], MEASURES
    )


def target_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather rows without a valid target and targets without a matching weather row."""
    weather = read_table(spark, data_dir, "nwp_train")
    targets = read_table(spark, data_dir, "metered_output")
    return missing.audit_targets(weather, targets)


def farm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm's time range and production statistics, numbering farms in order of first appearance."""
    agg_exprs = {
        "first_time": "min(valid_time)",
        "last_time": "max(valid_time)",
        "n_production": "count(production)",
        "max_production": "max(production)",
        "mean_production": "avg(production)",
        "std_production": "stddev_samp(production)",
    }
    farms = aggregate_by(
        read_table(spark, data_dir, "farm_hours"),
        ["wf"],
        first_id="min(id)",
        n="count(*)",
        **agg_exprs,
    )
    configured_farms = read_table(spark, data_dir, "farm_settings").selectExpr(
        "wf", "true AS listed"
    )
    numbered = number_rows(farms, [], ["first_id"]).join(configured_farms, "wf", "left")
    return numbered.selectExpr(
        "wf",
        "row_no + 1 AS farm_no",
        "n AS n_rows",
        *agg_exprs,
        "listed IS NOT NULL AS has_settings",
    )


def sample_hours(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of non-null temperatures per farm, to mask when evaluating imputation."""
    observed = (
        read_table(spark, data_dir, "farm_hours")
        .filter("t IS NOT NULL")
        .select("id", "wf", "valid_time", "t")
    )
    return sample_rows(observed, ["wf"], size, seed).select(
        *observed.columns, "n_eligible"
    )


def interpolation_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-farm errors of five simple imputation methods on masked temperatures."""
    numbered = number_rows(_load_temperatures(spark, data_dir), ["wf"])
    return compute_imputation_errors(
        impute_from_neighbours(numbered, ["wf"], "t", PERIODIC_MASK_CONDITION), ["wf"]
    )


def interpolation_errors_by_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Evaluate the simple methods per farm on each weather model's latest wind, temperature and cloud cover."""
    latest_runs = coalesce_latest_runs(
        with_valid_time(read_table(spark, data_dir, "nwp_train"))
    )
    columns = columns or [
        name for name in latest_runs.columns if name.startswith("nwp")
    ]
    return compare_methods(
        latest_runs, ["wf"], columns, PERIODIC_MASK_CONDITION, methods
    )


def spline_interpolation_errors(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute the errors of an interpolating and a smoothing spline of `order` on periodically masked temperatures."""
    numbered = number_rows(_load_temperatures(spark, data_dir), ["wf"])
    errors = compute_imputation_errors(
        impute_with_splines(numbered, ["wf"], "t", PERIODIC_MASK_CONDITION, order),
        ["wf"],
    )
    return errors.selectExpr(
        "wf",
        "method",
        f"{order} AS spline_order",
        "n_hidden",
        "mean_error",
        "median_error",
    )


def sampled_interpolation_errors(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Compare all seven imputation methods on a random sample of masked temperatures per farm."""
    observed = _load_temperatures(spark, data_dir)
    sampled_ids = sample_rows(observed, ["wf"], size, seed).selectExpr(
        "id", "true AS drawn"
    )
    numbered = number_rows(observed.join(sampled_ids, "id", "left"), ["wf"])
    mask = "drawn IS NOT NULL"
    imputed = impute_from_neighbours(numbered, ["wf"], "t", mask)
    return compute_imputation_errors(
        imputed.unionByName(impute_with_splines(numbered, ["wf"], "t", mask)), ["wf"]
    )


def _load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "farm_hours")
        .filter("t > 0")
        .select("id", "wf", "valid_time", "t")
    )
