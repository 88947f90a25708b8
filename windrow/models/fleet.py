"""Fit, apply, save and load models for many farms and algorithms, represented as DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from windrow.models.algorithms import ALGORITHMS
from windrow.models.learner import Learner, ModelPart, DatasetProfile, predict_all
from windrow.models.nearest import predict_from_neighbours
from windrow.models.recipes import SETUP_FIELDS, encode, inverse_transform_target
from windrow.models.training import apply_models, fit_models
from windrow.operators.blocks import Columns, columns_ddl, matrix
from windrow.operators.frames import derive, max_count, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.runtime import run_concurrently, materialise, write_scratch
from windrow.sources.keyed import FARM_BUCKET
from windrow.sources.stores import FarmPartitionedTable, create_empty_df

MODEL_ID_COLUMNS = ("alg", "k_best", "params")


@dataclass(frozen=True)
class FleetModels:
    """A collection of fitted models, one per row of `setups`.

    Attributes:
        keys: the columns that identify a training set, such as `wf`.
        largest_sets: the maximum training row count per algorithm.
        setups: each model's fitted transforms, selected features and weights (in the `model` column).
        memory: the encoded training rows of the KNN models, which have no weights.
    """

    keys: Sequence[str]
    largest_sets: Mapping[str, int]
    setups: DataFrame
    memory: DataFrame

    @property
    def algs(self) -> frozenset[str]:
        """The algorithms used by these models."""
        return frozenset(self.largest_sets)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        setups_df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
    ) -> FleetModels:
        """Fit one model per setup on the rows of `train_df` with matching `keys`."""
        model_keys = [*keys, *MODEL_ID_COLUMNS]
        setups_df = materialise(setups_df)
        max_train_rows = _largest_sets(setups_df)
        examples_df = encode(train_df, setups_df, keys, features).select(
            *model_keys, "id", "x", "y"
        )
        fitted_df = derive(setups_df.filter("alg = 'KNN'"), model="binary(NULL)")
        if max_train_rows.keys() - {"KNN"}:
            weights_df = fit_models(
                examples_df.filter("alg != 'KNN'"),
                model_keys,
                _create_learner,
                max(max_train_rows.values()),
            )
            fitted_df = materialise(
                fitted_df.unionByName(weights_df.join(setups_df, model_keys))
            )
        return cls(keys, max_train_rows, fitted_df, examples_df.filter("alg = 'KNN'"))

    def predict(
        self, df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score each row with every model that matches its keys.

        Returns the model's key columns, `id`, the `keep` columns and the unclamped `prediction`. All `features` must
        be non-null. Rows with no matching model are dropped.
        """
        model_keys = [*self.keys, *MODEL_ID_COLUMNS]
        passthrough_cols = ["id", *keep, "target"]
        encoded_df = encode(df, self.setups, self.keys, features).select(
            *model_keys, *passthrough_cols, "x"
        )

        def predict_block(
            key: dict, model: list[ModelPart], block: pa.Table
        ) -> Iterator[Columns]:
            prediction = predict_all(
                ALGORITHMS[key["alg"]].learner, model, matrix(block)
            )[:, 0]
            yield {
                **{name: block[name] for name in passthrough_cols},
                "prediction": prediction,
            }

        def predict_from_weights() -> DataFrame:
            schema = f"{columns_ddl(encoded_df, passthrough_cols)}, prediction double"
            return apply_models(
                self.setups,
                encoded_df.filter("alg != 'KNN'"),
                model_keys,
                predict_block,
                schema,
            )

        def predict_knn() -> DataFrame:
            max_rows = self.largest_sets["KNN"] + max_count(
                aggregate_by(df, self.keys, n="count(*)"), "n"
            )
            return predict_from_neighbours(
                self.memory,
                encoded_df.filter("alg = 'KNN'"),
                model_keys,
                passthrough_cols,
                max_rows,
            )

        predict_fns = [predict_knn] * ("KNN" in self.algs) + [predict_from_weights] * (
            self.algs != {"KNN"}
        )
        predictions_df = reduce(
            DataFrame.unionByName, run_concurrently(df.sparkSession, *predict_fns)
        )
        return derive(
            predictions_df, prediction=inverse_transform_target("prediction")
        ).drop("target")

    def summary(self) -> DataFrame:
        """Return one row per model with `n_train` and the sorted names of its `features`."""
        return self.setups.selectExpr(
            *self.keys,
            *MODEL_ID_COLUMNS,
            "n_train",
            "array_sort(inputs.feature) AS features",
        )


class ModelStore:
    """Stores models as Parquet, with one table per algorithm, partitioned by farm."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        setup_schema = f"wf string, {SETUP_FIELDS}, model binary"
        example_schema = "wf string, alg string, k_best int, params string, id bigint, x array<float>, y double"
        self._setups = {
            alg: FarmPartitionedTable(
                spark, f"{path}/{alg}/setups", setup_schema, is_summary=True
            )
            for alg in ALGORITHMS
        }
        self._memory = FarmPartitionedTable(
            spark, f"{path}/KNN/neighbours", example_schema
        )

    def save(
        self,
        models: FleetModels,
        farm: str | None = None,
        algs: Collection[str] = tuple(ALGORITHMS),
    ) -> None:
        """Overwrite all stored models of `algs`, for the whole fleet or for one farm.

        Existing models are removed even if a farm has no new one, so no stale models remain.
        """

        def overwrite_table(
            table: FarmPartitionedTable, df: DataFrame, alg: str
        ) -> None:
            table.replace(
                df.filter(f"alg = '{alg}'") if alg in models.algs else df.limit(0), farm
            )

        writes = [(self._setups[alg], models.setups, alg) for alg in algs]
        writes += [(self._memory, models.memory, "KNN")] * ("KNN" in algs)
        run_concurrently(
            self.spark, *(partial(overwrite_table, *args) for args in writes)
        )

    def load(self, farm: str | None = None, alg: str | None = None) -> FleetModels:
        """Load the stored models, optionally filtered by farm or algorithm."""
        tables = [
            table
            for name, table in self._setups.items()
            if alg in (None, name) and table.exists()
        ]
        if not tables:
            raise FileNotFoundError(
                f"no {alg or 'such'} models were ever saved in {self.path}"
            )
        setups_df = reduce(
            DataFrame.unionByName, (table.read(farm) for table in tables)
        )
        knn_train_df = (
            self._memory.read(farm)
            if self._memory.exists()
            else create_empty_df(self.spark, self._memory.schema)
        )
        return FleetModels(["wf"], _largest_sets(setups_df), setups_df, knn_train_df)


class ServingModels:
    """A snapshot of a fleet's models in a fixed number of farm buckets, for streams that need a few farms at a time.

    Its files are listed only once, and it is unaffected by jobs that concurrently overwrite the stored models.
    """

    def __init__(self, models: FleetModels):
        def snapshot_by_bucket(df: DataFrame) -> DataFrame:
            bucketed_df = derive(df, bucket=FARM_BUCKET).hint("rebalance", "bucket")
            return df.sparkSession.read.schema(bucketed_df.schema).parquet(
                write_scratch(bucketed_df, by=["bucket"])
            )

        self._largest_sets = models.largest_sets
        self._tables = [snapshot_by_bucket(df) for df in (models.setups, models.memory)]

    def for_farms_of(self, df: DataFrame) -> FleetModels:
        """Return the models for the farms in `df`, reading only those farms' buckets."""
        farms = LookupTable(df.select("wf").distinct(), ["wf"])
        buckets = [
            bucket
            for (bucket,) in farms.table.selectExpr(FARM_BUCKET).distinct().collect()
        ]
        filtered_dfs = (
            farms.attach(table.filter(table.bucket.isin(buckets)).drop("bucket"))
            for table in self._tables
        )
        return FleetModels(["wf"], self._largest_sets, *filtered_dfs)


def _largest_sets(setups_df: DataFrame) -> dict[str, int]:
    """Return the maximum training row count for each algorithm in `setups_df`."""
    sizes = dict(
        aggregate_by(setups_df, ["alg"], n_train="max(n_train)")
        .orderBy("alg")
        .take(len(ALGORITHMS) + 1)
    )
    if unknown := set(sizes) - set(ALGORITHMS):
        raise ValueError(
            f"unknown algorithms {sorted(unknown)}; choose from {list(ALGORITHMS)}"
        )
    return sizes


def _create_learner(key: dict, profile: DatasetProfile) -> Learner:
    algorithm = ALGORITHMS[key["alg"]]
    return algorithm.learner([algorithm.parse(key["params"])], profile)
