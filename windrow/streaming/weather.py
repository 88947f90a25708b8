"""Streaming jobs that process raw weather data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.values import all_not_null, percentage
from windrow.operators.frames import derive, explode_variants, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.weather import (
    GAP_FILL_COLUMNS,
    blend_models,
    fill_model_gaps,
    coalesce_latest_runs,
    filter_invalid_times,
    with_valid_time,
)
from windrow.runtime import run_concurrently, materialise, scratch_scope
from windrow.sources.forecast_columns import WEATHER_MODELS
from windrow.sources.keyed import FARM_BUCKET, KeyedTable
from windrow.sources.stores import AppendLog, with_farm_partition
from windrow.sources.tables import WEATHER_SCHEMA
from windrow.streaming.job import StreamJob, write_stream_to_log

_HOUR_SCHEMA = "id bigint, wf string, valid_time timestamp_ntz"
_MONTH_EXPR = "year(valid_time) * 100 + month(valid_time)"
_SORT_KEY = "struct(valid_time, id)"
_IS_COMPLETE = all_not_null(GAP_FILL_COLUMNS)
_LATEST_COLUMNS_BY_MODEL = {
    nwp: [f"nwp{nwp}_{variable}" for variable in model.variables]
    for nwp, model in WEATHER_MODELS.items()
}
_DAY_AHEAD_SCHEMA = f"{_HOUR_SCHEMA}, " + ", ".join(
    f"{name} double" for names in _LATEST_COLUMNS_BY_MODEL.values() for name in names
)


def _select_day_ahead_runs(raw_df: DataFrame) -> DataFrame:
    return coalesce_latest_runs(with_valid_time(raw_df), day_ahead="true")


class _WeatherJob(StreamJob):
    input_table = "nwp_test"

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined because of a malformed timestamp."""
        return self.spark.read.schema(WEATHER_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )


class DayAheadWeather(_WeatherJob):
    """Appends each row's latest day-ahead forecast runs to a table partitioned by farm."""

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        partitioned_df = derive(
            with_farm_partition(_select_day_ahead_runs(stream_df)), month=_MONTH_EXPR
        ).repartition("farm", "month")
        return {
            "weather": self.files(partitioned_df.drop("month"), "weather").partitionBy(
                "farm"
            ),
            "quarantine": self.files(filter_invalid_times(stream_df), "quarantine"),
        }

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(f"{_DAY_AHEAD_SCHEMA}, farm string")
            .parquet(f"{self.folder}/weather")
            .drop("farm")
        )


class BlendedWeather(_WeatherJob):
    """Upserts gap-filled, blended weather by id, updating earlier hours when late data changes their filled values.

    Gap filling never crosses a complete row (one with no nulls in `GAP_FILL_COLUMNS`). Each micro-batch therefore
    recomputes a farm only from the last complete row before its earliest hour to the first one after its latest.
    The small per-farm `months` index is used to prune `received` to the monthly partitions covering that range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.received = KeyedTable(
            spark, f"{folder}/received", _DAY_AHEAD_SCHEMA, ["id"], _MONTH_EXPR
        )
        months_schema = "wf string, month int, first_complete timestamp_ntz, last_complete timestamp_ntz"
        self.months = KeyedTable(
            spark, f"{folder}/months", months_schema, ["wf", "month"]
        )
        blended_schema = f"{_HOUR_SCHEMA}, u double, v double, t double, clct double"
        self.blended = KeyedTable(
            spark, f"{folder}/blended", blended_schema, ["id"], _MONTH_EXPR
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "weather": _select_day_ahead_runs(stream_df).writeStream.foreachBatch(
                self._revise
            ),
            "quarantine": self.files(filter_invalid_times(stream_df), "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.blended.read()

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.blended.has(batch_id):
            return
        with scratch_scope(self.spark):
            deduplicated_df = self.stored(batch_df.dropDuplicates(["id"]))
            run_concurrently(
                self.spark,
                *(
                    partial(upsert, deduplicated_df, batch_id)
                    for upsert in (self.received.upsert, self._note)
                ),
            )
            recomputed_df = materialise(
                blend_models(
                    fill_model_gaps(self._around(deduplicated_df, batch_id), ["wf"])
                )
            )
            existing_df = self.blended.held_before(recomputed_df, batch_id).select(
                recomputed_df.columns
            )
            self.blended.upsert(
                materialise(recomputed_df.subtract(existing_df)), batch_id
            )

    def _note(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the `months` index with the timestamps of the first and last complete row per farm and month."""
        bound_aggs = {
            "first_complete": "min(first_complete)",
            "last_complete": "max(last_complete)",
        }
        complete_times_df = derive(
            batch_df,
            month=_MONTH_EXPR,
            **dict.fromkeys(bound_aggs, f"IF({_IS_COMPLETE}, valid_time, NULL)"),
        )
        batch_bounds_df = materialise(
            aggregate_by(complete_times_df, self.months.keys, **bound_aggs)
        )
        combined_df = batch_bounds_df.union(
            self.months.held_before(batch_bounds_df, batch_id)
        )
        self.months.upsert(
            materialise(aggregate_by(combined_df, self.months.keys, **bound_aggs)),
            batch_id,
        )

    def _around(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read `received` for each farm's time range in the batch, extended to the nearest complete row on each side."""
        time_ranges = LookupTable(
            aggregate_by(
                batch_df, ["wf"], earliest="min(valid_time)", latest="max(valid_time)"
            ),
            ["wf"],
        )
        months_df = time_ranges.attach(
            self.months.read(batch_id, self.months.parts_of(time_ranges.table))
        )
        required_months_df = _filter_between_boundaries(
            months_df, "month", "first_complete < earliest", "last_complete > latest"
        )
        partitions = map(
            tuple,
            required_months_df.selectExpr(FARM_BUCKET, "month").distinct().collect(),
        )
        received_df = time_ranges.attach(self.received.read(batch_id, partitions))
        lower_condition, upper_condition = (
            f"{_IS_COMPLETE} AND valid_time {comparison}"
            for comparison in ("< earliest", "> latest")
        )
        return _filter_between_boundaries(
            received_df, _SORT_KEY, lower_condition, upper_condition
        ).select(batch_df.columns)


def _filter_between_boundaries(
    df: DataFrame, sort_key: str, lower_condition: str, upper_condition: str
) -> DataFrame:
    """Keep each farm's rows from the last match of `lower_condition` to the first match of `upper_condition`.

    Rows are compared by `sort_key` and both bounds are inclusive. A side with no matching row is unbounded.
    """
    lower_bound = f"max(IF({lower_condition}, {sort_key}, NULL))"
    upper_bound = f"min(IF({upper_condition}, {sort_key}, NULL))"
    with_bounds_df = attach(
        df, aggregate_by(df, ["wf"], since=lower_bound, until=upper_bound), ["wf"]
    )
    return with_bounds_df.filter(
        f"(since IS NULL OR {sort_key} >= since) AND (until IS NULL OR {sort_key} <= until)"
    )


class DailyCoverage(StreamJob):
    """Counts received hours and hours whose model values are all null, per farm, day and weather model."""

    input_table = "nwp_test"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "wf string, day date, nwp string, n_rows bigint, n_empty bigint"
        self.counts = AppendLog(spark, f"{folder}/coverage", schema)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_df = derive(
            coalesce_latest_runs(with_valid_time(stream_df)), day="date(valid_time)"
        )
        empty_count_aggs = {
            f"empty{nwp}": f"count_if(coalesce({', '.join(columns)}) IS NULL)"
            for nwp, columns in _LATEST_COLUMNS_BY_MODEL.items()
        }
        daily_df = aggregate_by(
            hourly_df, ["wf", "day"], n_rows="count(*)", **empty_count_aggs
        )
        model_variants = [
            {"nwp": f"'{nwp}'", "n_empty": f"empty{nwp}"}
            for nwp in _LATEST_COLUMNS_BY_MODEL
        ]
        return {
            "coverage": write_stream_to_log(
                explode_variants(daily_df, ["wf", "day", "n_rows"], model_variants),
                self.counts,
            ).outputMode("update")
        }

    def result(self) -> DataFrame:
        return derive(
            self.counts.latest(["wf", "day", "nwp"]),
            missing_pct=percentage("n_empty", "n_rows"),
        )
