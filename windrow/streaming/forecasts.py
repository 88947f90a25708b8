"""Streaming jobs over saved forecasts, which producers may resend any number of times."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.statistics import cape
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.scoring import clamp_predictions, with_actuals
from windrow.runtime import (
    materialise,
    scratch_scope,
    ship_package,
    estimate_task_count,
)
from windrow.sources import files
from windrow.sources.keyed import KeyedTable
from windrow.sources.stores import replace_table
from windrow.sources.tables import SCHEMAS
from windrow.streaming.job import StreamJob

# Maximum number of id ranges per micro-batch used to prune row groups when scanning the targets.
MAX_ID_RANGES = 32

_ERROR_AGGREGATES = {
    "n_rows": "count(*)",
    "squared": "sum((prediction - production) * (prediction - production))",
    "absolute": "sum(abs(prediction - production))",
    "energy": "sum(production)",
    "absolute_energy": "sum(abs(production))",
}


def deduplicate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Deduplicate the stream on (batch_id, id), keeping the first row to arrive.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would skew a single task.
    Exact duplicates are therefore dropped map-side, before the shuffle.
    """
    ship_package(forecasts_df.sparkSession)
    return forecasts_df.mapInArrow(
        _deduplicate_batches, forecasts_df.schema
    ).dropDuplicates(["batch_id", "id"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


class RunningErrorsJob(StreamJob):
    """Upserts running error metrics per farm and algorithm after each micro-batch.

    `targets` is a static table with one row per id. It is written sorted by id on first start, so a micro-batch scans
    only the id ranges it needs. The batch's error sums are then added to the running totals of its farms.
    """

    input_table = "stored_forecasts"

    def __init__(self, spark: SparkSession, folder: str, targets: DataFrame):
        super().__init__(spark, folder)
        self.targets = targets.select("id", "production")
        totals_schema = "n_rows bigint, squared double, absolute double, energy double, absolute_energy double"
        metrics_schema = (
            "rmse double, mae double, cape double, last_written timestamp_ntz"
        )
        self.scores = KeyedTable(
            spark,
            f"{folder}/scores",
            f"wf string, alg string, {totals_schema}, {metrics_schema}",
            ["wf", "alg"],
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        targets = self._sorted_targets()

        def update_scores(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._add(self.stored(batch_df), targets, batch_id)

        return {
            "scores": deduplicate_forecasts(
                stream_df.filter("prediction IS NOT NULL")
            ).writeStream.foreachBatch(update_scores)
        }

    def result(self) -> DataFrame:
        return self.scores.read().select(
            "wf", "alg", "n_rows", "rmse", "mae", "cape", "last_written"
        )

    def _add(self, batch_df: DataFrame, targets: DataFrame, batch_id: int) -> None:
        model_keys = ["wf", "alg"]
        last_written_agg = {"last_written": "max(last_written)"}
        joined_df = clamp_predictions(
            with_actuals(batch_df, targets.filter(build_id_range_filter(batch_df)))
        )
        batch_totals_df = materialise(
            aggregate_by(
                joined_df,
                model_keys,
                **_ERROR_AGGREGATES,
                last_written="max(written_at)",
            )
        )
        existing_df = self.scores.held_before(batch_totals_df, batch_id).select(
            batch_totals_df.columns
        )
        totals_df = aggregate_by(
            batch_totals_df.union(existing_df),
            model_keys,
            **{name: f"sum({name})" for name in _ERROR_AGGREGATES},
            **last_written_agg,
        )
        metric_exprs = {"rmse": "sqrt(squared / n_rows)", "mae": "absolute / n_rows"}
        scores_df = derive(
            totals_df,
            **metric_exprs,
            cape=cape("absolute", "energy", "absolute_energy"),
        )
        self.scores.upsert(materialise(scores_df), batch_id)

    def _sorted_targets(self) -> DataFrame:
        path = f"{self.folder}/targets"
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            partitioned_df = self.targets.repartitionByRange(
                estimate_task_count(self.targets), "id"
            )
            replace_table(partitioned_df.sortWithinPartitions("id"), path)
        return self.spark.read.schema(self.targets.schema).parquet(path)


def build_id_range_filter(df: DataFrame) -> str:
    """Build a pushdown predicate that covers every `id` in `df` with at most `MAX_ID_RANGES` tight ranges."""
    min_id, max_id = df.selectExpr("min(id)", "max(id)").first()
    if min_id is None:
        return "false"
    bucket_expr = f"(CAST(id AS DECIMAL(20)) - {min_id}) DIV {(max_id - min_id) // MAX_ID_RANGES + 1}"
    ranges = aggregate_by(
        derive(df, stretch=bucket_expr), ["stretch"], low="min(id)", high="max(id)"
    ).collect()
    return " OR ".join(f"id BETWEEN {row.low} AND {row.high}" for row in sorted(ranges))


class SubmissionAppendJob(StreamJob):
    """Appends each valid forecast to CSV exactly once and quarantines rows with a null prediction."""

    input_table = "stored_forecasts"

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = clamp_predictions(stream_df.filter("prediction IS NOT NULL"))
        submission_df = deduplicate_forecasts(
            valid_df.selectExpr("batch_id", "id", "wf", "prediction AS production")
        )
        return {
            "submission": self.files(submission_df, "submission", "csv").options(
                **files.INTERNAL_CSV_OPTIONS
            ),
            "quarantine": self.files(
                stream_df.filter("prediction IS NULL"), "quarantine"
            ),
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            "batch_id bigint, id bigint, wf string, production double"
        )
        return files.restore_empty_farm_names(
            reader.options(**files.INTERNAL_CSV_OPTIONS).csv(
                f"{self.folder}/submission"
            )
        )

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined for having no valid prediction."""
        return self.spark.read.schema(SCHEMAS[self.input_table]).parquet(
            f"{self.folder}/quarantine"
        )
