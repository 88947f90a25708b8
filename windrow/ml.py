"""Feature engineering, per-farm models and the CAPE metric as `pyspark.ml` stages, for use in a `Pipeline`."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from windrow.functions.statistics import error_metrics
from windrow.functions.values import all_not_null
from windrow.models.algorithms import ALGORITHMS
from windrow.models.fleet import FleetModels, ModelStore
from windrow.models.tuning import ModelSearch, select_best_candidates
from windrow.operators.features import BASIC_FEATURES, FeatureSet
from windrow.operators.scoring import clamp_predictions
from windrow.operators.splits import N_FOLDS


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class WindFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the features of a `FeatureSet` to a DataFrame with `valid_time`, `u`, `v` and `t` columns."""

    time = _param("time", "add hour and month", TypeConverters.toBoolean)
    cyclic = _param(
        "cyclic",
        "add sines and cosines of direction, hour and month",
        TypeConverters.toBoolean,
    )
    inverseTemperature = _param(
        "inverseTemperature", "add 1/t", TypeConverters.toBoolean
    )
    interactions = _param(
        "interactions",
        "add products of speed, direction and temperature",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            time=True, cyclic=False, inverseTemperature=False, interactions=False
        )
        self._set(**params)

    def featureSet(self) -> FeatureSet:
        """Return the `FeatureSet` configured by this transformer's params."""
        return FeatureSet(
            *map(
                self.getOrDefault,
                (self.time, self.cyclic, self.inverseTemperature, self.interactions),
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.featureSet().expand(dataset)


class FleetRegressor(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Tunes and fits one `production` model per `wf`. The input must also have `id`, `valid_time` and `inputCols`.

    Spark's `CrossValidator` would leak future data into training and select a single model for the whole fleet.
    """

    alg = _param("alg", f"one of {', '.join(ALGORITHMS)}", TypeConverters.toString)
    kBest = _param(
        "kBest", "how many of the input columns each model gets", TypeConverters.toInt
    )
    numFolds = _param(
        "numFolds",
        "the number of expanding cross-validation folds",
        TypeConverters.toInt,
    )
    transformTarget = _param(
        "transformTarget", "fit on transformed production", TypeConverters.toBoolean
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            inputCols=BASIC_FEATURES.names,
            alg="KNN",
            kBest=2,
            numFolds=N_FOLDS,
            transformTarget=False,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> FleetRegressionModel:
        features = self.getInputCols()
        alg = self.getOrDefault(self.alg)
        train_df = dataset.filter(all_not_null([*features, "production"]))
        search = ModelSearch(
            train_df,
            ["wf"],
            features,
            *map(self.getOrDefault, (self.numFolds, self.transformTarget)),
        )
        trials = search.with_feature_counts([self.getOrDefault(self.kBest)])
        best_df = select_best_candidates(
            search.score_candidates(alg, ALGORITHMS[alg].grid, trials), ["wf"]
        )
        return FleetRegressionModel(search.refit(best_df))._set(inputCols=features)


class FleetRegressionModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a non-negative `prediction` column, which is null if a feature is missing or the farm has no model."""

    def __init__(self, models: FleetModels | None = None):
        super().__init__()
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getInputCols()
        predictions_df = clamp_predictions(
            self.models.predict(dataset.filter(all_not_null(features)), features)
        )
        return dataset.join(predictions_df.select("id", "prediction"), "id", "left")

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        ModelStore(self.sparkSession, f"{path}/data").save(self.instance.models)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> FleetRegressionModel:
        model = super().load(path)
        model.models = ModelStore(self.sparkSession, f"{path}/data").load()
        return model


class CapeEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes CAPE: total absolute error as a percentage of total production.

    Rows with a null label or prediction are ignored. The result is NaN if the metric is undefined.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(labelCol="production")
        self._set(**params)

    def isLargerBetter(self) -> bool:
        return False

    def _evaluate(self, dataset: DataFrame) -> float:
        columns = self.getLabelCol(), self.getPredictionCol()
        cape = (
            dataset.filter(all_not_null(columns))
            .selectExpr(error_metrics(*columns)["cape"])
            .first()[0]
        )
        return float("nan") if cape is None else cape
