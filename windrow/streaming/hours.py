"""Streaming outlier detection and inference on blended hourly data, using curves and models fitted on history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.values import all_not_null
from windrow.models.fleet import ModelStore, ServingModels
from windrow.operators.features import BASIC_FEATURES, FeatureSet
from windrow.operators.outliers import ANY_OUTLIER_FLAG, OUTLIER_FLAGS, PowerCurves
from windrow.operators.scoring import clamp_predictions
from windrow.operators.splits import is_history
from windrow.sources.stores import AppendLog
from windrow.streaming.job import StreamJob, write_stream_to_log


class OutlierAlertJob(StreamJob):
    """Appends an alert for each hourly record after `history_until` that is an outlier on its farm's power curve."""

    input_table = "farm_hours"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        curves: PowerCurves,
        history_until: datetime,
    ):
        super().__init__(spark, folder)
        self.curves = curves
        self.history_until = history_until
        base_schema = "id bigint, wf string, valid_time timestamp_ntz, wspeed double, production double"
        self.alerts = AppendLog(
            spark,
            f"{folder}/alerts",
            ", ".join([base_schema, *(f"{flag} boolean" for flag in OUTLIER_FLAGS)]),
        )

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        live_df = stream_df.filter(f"NOT {is_history(self.history_until)}")
        return {
            "alerts": write_stream_to_log(
                live_df,
                self.alerts,
                lambda batch_df: self.curves.flag(batch_df).filter(ANY_OUTLIER_FLAG),
            )
        }

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveForecastJob(StreamJob):
    """Appends a forecast for each hourly record after `history_until`, using its farm's stored models.

    Inference only: the job uses the models as stored at startup, and each micro-batch reads only its farms' buckets.
    """

    input_table = "farm_hours"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_store: ModelStore,
        history_until: datetime,
        features: FeatureSet = BASIC_FEATURES,
    ):
        super().__init__(spark, folder)
        self.store = model_store
        self.history_until = history_until
        self.features = features
        schema = "id bigint, wf string, alg string, valid_time timestamp_ntz, prediction double"
        self.forecasts = AppendLog(spark, f"{folder}/forecasts", schema, by_farm=True)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        feature_cols = self.features.names
        models = ServingModels(self.store.load())
        live_df = stream_df.filter(f"NOT {is_history(self.history_until)}").drop(
            "production"
        )
        features_df = self.features.expand(live_df).filter(all_not_null(feature_cols))

        def predict_batch(batch_df: DataFrame) -> DataFrame:
            hourly_df = self.stored(batch_df)
            return clamp_predictions(
                models.for_farms_of(hourly_df).predict(
                    hourly_df, feature_cols, keep=["valid_time"]
                )
            )

        return {
            "forecasts": write_stream_to_log(features_df, self.forecasts, predict_batch)
        }

    def result(self) -> DataFrame:
        return self.forecasts.read()
