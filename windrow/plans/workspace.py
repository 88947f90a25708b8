"""Output table locations and schemas: one table per layer, from quarantined input to the submission."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from windrow.models.fleet import ModelStore
from windrow.operators.features import features_ddl
from windrow.plans.options import Options
from windrow.runtime import new_shared_path
from windrow.sources.stores import AppendLog, FarmPartitionedTable, filter_by_farm
from windrow.sources.tables import SCHEMAS, read_table

_HOUR_SCHEMA = "id bigint, wf string, split string, valid_time timestamp_ntz"
_WEATHER_SCHEMA = "u double, v double, t double, clct double"
_SCORES_SCHEMA = "rmse double, mae double, r2 double, cape double, fit_seconds double"
_CURVE_SCHEMA = "train_rmse double, train_std double, test_rmse double, test_std double, fit_seconds double"


class PipelineTables:
    """Tables for one pipeline, from raw weather to fitted models. Evaluation and submission each have their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        flags_schema = "wspeed double, production double, is_top boolean, is_bottom boolean, is_sparse boolean"
        ranking_schema = "wf string, feature string, score double, rank int"
        self.quarantine = self._table(
            "quarantine", "source string, id bigint, wf string, time_text string"
        )
        self.power_curve = self._table(
            "reporting/power_curve", f"id bigint, wf string, {flags_schema}"
        )
        self.weather = self._table(
            "primary/features",
            f"{_HOUR_SCHEMA}, {_WEATHER_SCHEMA}",
            "split",
            format="csv",
        )
        self.targets = self._table(
            "primary/targets",
            "id bigint, wf string, split string, production double",
            "split",
            format="csv",
        )
        self.feature_names = _create_summary_table(
            spark,
            f"{root}/model_input/feature_names",
            "wf string, features array<string>",
        )
        self.feature_ranking = _create_summary_table(
            spark, f"{root}/reporting/feature_ranking", ranking_schema
        )
        self.models = ModelStore(spark, f"{root}/models")

    def prepared_hours(self, farm: str | None = None) -> DataFrame:
        """Return the exported weather left-joined to its targets. `production` is null where no target was exported."""
        targets_df = self.targets.read(farm).drop("wf")
        weather_df = self.weather.read(farm)
        return weather_df.join(targets_df, ["id", "split"], "left").select(
            *weather_df.columns, "production"
        )

    def expanded(self, derived_features: Sequence[str]) -> FarmPartitionedTable:
        """Return the table of prepared hourly rows with all derived columns."""
        schema = f"{_HOUR_SCHEMA}, {_WEATHER_SCHEMA}, {features_ddl(derived_features)}, production double"
        return self._table("features/expanded", schema, "split")

    def model_input(self, features: Sequence[str]) -> FarmPartitionedTable:
        """Return the table of prepared hourly rows with only the model input columns."""
        return self._table(
            "model_input/sets",
            f"{_HOUR_SCHEMA}, {features_ddl(features)}, production double",
            "split",
        )

    def stored_features(self, options: Options) -> list[str]:
        """Return the ordered feature names of the model input, which must match across the selected farms."""
        if not self.feature_names.exists():
            raise ValueError(
                f"{self.root} holds no features; run the feature job first"
            )
        feature_sets = (
            self.feature_names.read(options.farm).select("features").distinct().take(2)
        )
        if len(feature_sets) > 1:
            raise ValueError(
                "the farms have different feature sets; build them with one setting, or name a farm"
            )
        if not feature_sets and options.farm is not None:
            raise ValueError(
                f"{self.root} holds no features of the farm {options.farm!r}; run the feature job for it"
            )
        # If the feature job ran but found no farms, use the configured names: there are no rows they could mismatch.
        return feature_sets[0].features if feature_sets else options.feature_set.names

    def _table(
        self, name: str, schema: str, *partition_columns: str, format: str = "parquet"
    ) -> FarmPartitionedTable:
        return FarmPartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_columns, format
        )


class ModelOutput:
    """Prediction and diagnostic tables written by one algorithm's modelling job. Models are stored separately."""

    def __init__(self, spark: SparkSession, root: str):
        hour_schema = "id bigint, wf string, run_id bigint, valid_time timestamp_ntz, production double"
        best_model_schema = "features array<string>, params string"
        error_line_schema = "wf string, run_id bigint, split string, n_rows bigint, r2 double, slope double, intercept double"
        candidate_schema = (
            "wf string, k_best int, candidate int, candidate_params string, fold int"
        )
        history_schema = "wf string, run_id bigint, epoch int, loss double, mae double, val_loss double, val_mae double"
        curve_point_schema = (
            f"wf string, run_id bigint, {best_model_schema}, step int, {_CURVE_SCHEMA}"
        )
        self.predictions = FarmPartitionedTable(
            spark,
            f"{root}/predictions",
            f"{hour_schema}, prediction double, k_best int, {best_model_schema}",
        )
        self.residuals = FarmPartitionedTable(
            spark,
            f"{root}/residuals",
            f"{hour_schema}, split string, fitted double, residual double",
        )
        self.error_lines = _create_summary_table(
            spark, f"{root}/error_lines", error_line_schema
        )
        self.fold_scores = _create_summary_table(
            spark, f"{root}/fold_scores", f"{candidate_schema}, {_SCORES_SCHEMA}"
        )
        self.fold_errors = _create_summary_table(
            spark, f"{root}/fold_errors", curve_point_schema
        )
        self.validation_curve = _create_summary_table(
            spark,
            f"{root}/validation_curve",
            f"{curve_point_schema}, param string, setting double",
        )
        self.learning_curve = _create_summary_table(
            spark, f"{root}/learning_curve", f"{curve_point_schema}, n_train bigint"
        )
        self.training_history = _create_summary_table(
            spark, f"{root}/training_history", history_schema
        )


class Workspace:
    """All output tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.evaluation = PipelineTables(spark, f"{root}/evaluation")
        self.submission = PipelineTables(spark, f"{root}/submission")

        forecast_run_schema = f"id bigint, wf string, nwp string, fc_day string, run string, valid_time timestamp_ntz, {_WEATHER_SCHEMA}"
        self.forecast_runs = FarmPartitionedTable(
            spark,
            f"{root}/exploration/runs",
            f"{forecast_run_schema}, production double",
            format="csv",
            compression="gzip",
        )
        self.unexplored = FarmPartitionedTable(
            spark,
            f"{root}/exploration/quarantine",
            "id bigint, wf string, time_text string",
        )

        forecast_schema = (
            "id bigint, wf string, alg string, run_id bigint, production double"
        )
        self.forecasts = FarmPartitionedTable(
            spark, f"{root}/submission/forecasts", forecast_schema
        )
        self.submission_csv = FarmPartitionedTable(
            spark,
            f"{root}/submission/csv",
            "ID bigint, Production double",
            format="csv",
        )
        self.unforecast = FarmPartitionedTable(
            spark,
            f"{root}/submission/unforecast",
            "id bigint, wf string, reason string",
        )

        range_schema = "wf string, feature string, train_min double, train_max double"
        out_of_range_schema = (
            f"id bigint, {range_schema}, feature_value double, side string"
        )
        self.training_ranges = _create_summary_table(
            spark, f"{root}/submission/training_ranges", range_schema
        )
        self.outside_ranges = FarmPartitionedTable(
            spark, f"{root}/submission/outside_ranges", out_of_range_schema
        )

        metadata_schema = "job string, options string, n_train bigint, n_test bigint, baseline_mae double"
        self.runs = AppendLog(
            spark, f"{root}/runs", f"{SCHEMAS['model_runs']}, {metadata_schema}"
        )
        self.stages = AppendLog(
            spark, f"{root}/stages", "attempt int, stage string, options string"
        )

    def for_backtest(self) -> Workspace:
        """Return a separate workspace for backtesting the submission."""
        return Workspace(self.spark, f"{self.root}/backtest")

    def model_output(self, alg: str) -> ModelOutput:
        """Return the evaluation output tables for one algorithm."""
        return ModelOutput(self.spark, f"{self.root}/evaluation/model_output/{alg}")


@dataclass(frozen=True)
class Run:
    """Context for one job execution: input directory, output workspace, options and stage `chain` ID, if any."""

    spark: SparkSession
    data_dir: str
    workspace: Workspace
    options: Options = field(default_factory=Options)
    chain: int | None = None

    @classmethod
    def in_new_workspace(cls, spark: SparkSession, data_dir: str, **options) -> Run:
        """Create a run that writes to a new directory in the cluster's shared scratch space."""
        return cls(
            spark,
            data_dir,
            Workspace(spark, new_shared_path(spark, "workspace")),
            Options(**options),
        )

    def with_options(self, **overrides) -> Run:
        """Return a copy of this run with the given options overridden."""
        return replace(self, options=replace(self.options, **overrides))

    def table(self, name: str) -> DataFrame:
        """Read an input table, filtered to the selected farm. The table must have a `wf` column."""
        return filter_by_farm(
            read_table(self.spark, self.data_dir, name), self.options.farm
        )


def _create_summary_table(
    spark: SparkSession, path: str, schema: str
) -> FarmPartitionedTable:
    return FarmPartitionedTable(spark, path, schema, is_summary=True)
