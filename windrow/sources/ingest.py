"""Ingestion of weather CSV files into a typed store, with a quarantine table and a load report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.frames import derive, aggregate_by
from windrow.operators.weather import filter_invalid_times, with_valid_time
from windrow.runtime import run_concurrently, materialise, scratch_scope
from windrow.sources.forecast_columns import WEATHER_COLUMNS
from windrow.sources.stores import FarmPartitionedTable
from windrow.sources.tables import (
    WEATHER_SCHEMA,
    WEATHER_VALUES_SCHEMA,
    read_csv,
    nullify_non_finite,
)


class WeatherStore:
    """Raw weather data, stored per source (such as 'train' or 'test') and partitioned by farm."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def accepted(self, source: str) -> FarmPartitionedTable:
        """Return the table of valid, typed rows for `source`."""
        schema = (
            f"id bigint, wf string, valid_time timestamp_ntz, {WEATHER_VALUES_SCHEMA}"
        )
        return FarmPartitionedTable(
            self.spark, f"{self.path}/accepted/{source}", schema
        )

    def rejected(self, source: str) -> FarmPartitionedTable:
        """Return the quarantine table for `source`: rows with a malformed timestamp, which is kept as raw text."""
        return FarmPartitionedTable(
            self.spark, f"{self.path}/quarantine/{source}", WEATHER_SCHEMA
        )

    def load(self, source: str, csv_path: str, multiline: bool = False) -> None:
        """Parse the CSV files once and write them as `source`, overwriting any previous load."""
        with scratch_scope(self.spark):
            raw_df = materialise(
                nullify_non_finite(
                    read_csv(self.spark, csv_path, WEATHER_SCHEMA, multiline)
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.accepted(source).replace(with_valid_time(raw_df)),
                lambda: self.rejected(source).replace(filter_invalid_times(raw_df)),
            )

    def report(self, sources: Sequence[str]) -> DataFrame:
        """Summarise each source and farm: accepted and rejected rows, distinct times, non-null values and time span."""
        n_values_expr = f"size(array_compact(array({', '.join(WEATHER_COLUMNS)})))"
        source_dfs = []
        for source in sources:
            accepted_df = (
                self.accepted(source)
                .read()
                .selectExpr("wf", "valid_time", f"{n_values_expr} AS n_values")
            )
            combined_df = accepted_df.unionByName(
                self.rejected(source).read().select("wf"), allowMissingColumns=True
            )
            source_dfs.append(derive(combined_df, source=f"'{source}'"))
        return aggregate_by(
            reduce(DataFrame.unionByName, source_dfs),
            ["source", "wf"],
            n_accepted="count(valid_time)",
            n_rejected="count_if(valid_time IS NULL)",
            n_times="count(DISTINCT valid_time)",
            n_values="coalesce(sum(n_values), 0)",
            first_time="min(valid_time)",
            last_time="max(valid_time)",
        )
