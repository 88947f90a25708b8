"""Stores for model outputs: saved predictions, the merged submission and the run log.

Every load is idempotent, and the result doesn't depend on the order in which loads arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.values import finite_or_null, clip_negative_to_zero
from windrow.operators.experiments import METRICS
from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.operators.lookup import attach
from windrow.operators.scoring import NEWEST_FIRST
from windrow.runtime import materialise, scratch_scope
from windrow.sources.stores import (
    AppendLog,
    FarmPartitionedTable,
    to_folder_name,
    replace_table,
)


class PredictionStore:
    """Stores the latest batch of predictions for each farm and algorithm."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "wf string, alg string, id bigint, batch_id bigint, written_at timestamp_ntz, prediction double"
        self.table = FarmPartitionedTable(
            spark, path, f"{schema}, algorithm string", ("algorithm",)
        )

    def load(self, forecasts_df: DataFrame) -> None:
        """Overwrite the (farm, algorithm) partitions for which `forecasts_df` contains a newer batch."""
        model_keys = ["wf", "alg"]
        with scratch_scope(self.table.spark):
            latest_df = top_n_per_group(
                forecasts_df.select(*model_keys, "batch_id", "written_at"),
                model_keys,
                NEWEST_FIRST,
            )
            if self.table.exists():
                existing_df = aggregate_by(
                    self.table.read(),
                    model_keys,
                    held_at="max(written_at)",
                    held_batch="max(batch_id)",
                )
                is_newer = "held_at IS NULL OR written_at > held_at OR (written_at = held_at AND batch_id > held_batch)"
                latest_df = latest_df.join(existing_df, model_keys, "left").filter(
                    is_newer
                )
            batch_keys = [*model_keys, "batch_id"]
            updates_df = attach(
                forecasts_df, latest_df.select(*batch_keys), batch_keys
            ).distinct()
            self.table.replace_folders(
                derive(updates_df, algorithm=to_folder_name("alg"))
            )

    def read(self) -> DataFrame:
        """Read the stored predictions."""
        return self.table.read().drop("algorithm")


class SubmissionTable:
    """Stores one production value per id: the latest non-null prediction across all algorithms.

    Each load appends only inserted or updated rows and commits atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "id bigint, wf string, alg string, batch_id bigint, written_at timestamp_ntz, production double"
        self.log = AppendLog(spark, f"{path}/loads", schema)
        self.csv_path = f"{path}/csv"

    def merge(self, forecasts_df: DataFrame) -> None:
        """Upsert forecasts by id, keeping the latest. Null predictions are ignored."""
        valid_df = derive(
            forecasts_df.filter("prediction IS NOT NULL"),
            production=clip_negative_to_zero("prediction"),
            is_new="true",
        )
        existing_df = derive(self.log.read(), is_new="false")
        latest_df = top_n_per_group(
            existing_df.unionByName(valid_df.drop("prediction")),
            ["id"],
            [*NEWEST_FIRST, "is_new"],
        )
        _append_if_not_empty(self.log, latest_df.filter("is_new"))

    def read(self) -> DataFrame:
        """Return the latest row for each id."""
        return self.log.latest(["id"])

    def export(self) -> None:
        """Export the table in submission format to its `csv` subdirectory."""
        replace_table(
            self.read().selectExpr("id AS ID", "production AS Production"),
            self.csv_path,
            format="csv",
        )


class RunEntries:
    """Training runs in long format, with one row per tag, parameter and metric, so each can be queried by name."""

    def __init__(self, spark: SparkSession, path: str):
        entry_schema = (
            "kind string, name string, text_value string, number_value double"
        )
        self.log = AppendLog(
            spark, path, f"run_id bigint, wf string, alg string, {entry_schema}"
        )

    def append(self, runs_df: DataFrame) -> None:
        """Append the runs that aren't logged yet. If a run has duplicate parameter names, keep the last value."""

        def build_entry(
            kind: str,
            name: str,
            text: str = "string(NULL)",
            number: str = "double(NULL)",
        ) -> str:
            return f"struct('{kind}' AS kind, {name} AS name, {text} AS text_value, {number} AS number_value)"

        has_later_duplicate = "exists(slice(params, i + 2, size(params)), later -> later.param <=> p.param)"
        has_unique_names = "size(array_distinct(params.param)) = size(params)"
        deduped_params = f"IF({has_unique_names}, params, filter(params, (p, i) -> NOT {has_later_duplicate}))"
        params = f"coalesce(transform({deduped_params}, p -> {build_entry('param', 'p.param', text='p.setting')}), array())"
        metrics = ", ".join(
            build_entry("metric", f"'{name}'", number=finite_or_null(f"scores.{name}"))
            for name in METRICS
        )
        status = build_entry("tag", "'run_status'", text="run_status")
        deduped_df = runs_df.select(
            "run_id", "wf", "alg", "run_status", "params", "scores"
        ).dropDuplicates(["run_id"])
        new_runs_df = deduped_df.join(
            self.log.read().filter("kind = 'tag'"), "run_id", "left_anti"
        )
        entries_df = new_runs_df.selectExpr(
            "run_id",
            "wf",
            "alg",
            f"inline(concat(array({status}, {metrics}), {params}))",
        )
        _append_if_not_empty(
            self.log,
            entries_df.filter(
                "name IS NOT NULL AND (kind != 'metric' OR number_value IS NOT NULL)"
            ),
        )

    def read(self) -> DataFrame:
        """Read all logged entries."""
        return self.log.read()


def _append_if_not_empty(log: AppendLog, df: DataFrame) -> None:
    with scratch_scope(log.spark):
        df = materialise(df)
        if not df.isEmpty():
            log.append(df)
