"""One-vs-rest logistic regression trained with full-batch gradient descent."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from windrow.operators.frames import derive
from windrow.runtime import ship_package

MAX_CLASSES = 10_000
GRADIENTS_PER_TASK = 128


@dataclass(frozen=True)
class OneVsRest:
    """One-vs-rest classifier. `weights` has one row per class in `labels`, with the intercept in the first column."""

    labels: list[int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_features: int,
        n_steps: int = 100,
        learning_rate: float = 1.0,
    ) -> OneVsRest:
        """Fit on a DataFrame with a `label` and a feature array `x`. Each step updates all classes in a single pass.

        Rows are cached as serialised matrices, and each pass returns only the summed gradient to the driver.
        """
        ship_package(train_df.sparkSession)
        class_counts = (
            train_df.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(
                f"more than {MAX_CLASSES} different labels; is the column a class at all?"
            )
        labels = [row["label"] for row in class_counts]
        n_rows = sum(row["count"] for row in class_counts)
        weights = np.zeros((len(labels), n_features + 1))
        if not labels:
            return cls(labels, weights)
        matrix_rdd = (
            train_df.select("label", "x").mapInArrow(_pack_batches, "matrix binary").rdd
        )
        depth = 1 + int(math.log(matrix_rdd.getNumPartitions(), GRADIENTS_PER_TASK))
        matrix_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for _ in range(n_steps):
                gradient = matrix_rdd.map(
                    partial(_gradient, labels, weights)
                ).treeReduce(np.add, depth)
                weights = weights - learning_rate * gradient / n_rows
            return cls(labels, weights)
        finally:
            matrix_rdd.unpersist()

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` label (lowest on ties) and its `probability`. Return no rows if there are no classes."""
        if not self.labels:
            return derive(df, predicted="int(NULL)", probability="double(NULL)").limit(
                0
            )
        labels = np.array(self.labels)
        weights = self.weights

        @F.arrow_udf("predicted int, probability double")
        def predict_class(x: pa.Array) -> pa.Array:
            features = x.flatten().to_numpy().astype(np.float64).reshape(len(x), -1)
            probabilities = _sigmoid(weights[:, 0] + features @ weights[:, 1:].T)
            columns = [
                pa.array(labels[probabilities.argmax(1)], pa.int32()),
                pa.array(probabilities.max(1)),
            ]
            return pa.StructArray.from_arrays(columns, ["predicted", "probability"])

        ship_package(df.sparkSession)
        return df.withColumn("_best", predict_class("x")).select(*df.columns, "_best.*")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per class, for storage."""
        return spark.createDataFrame(
            zip(self.labels, self.weights.tolist()), "label int, weights array<double>"
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch as a float64 matrix whose columns are the label, a constant 1 and the features."""
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
        matrix = np.column_stack(
            [batch["label"].to_numpy(), np.ones(batch.num_rows), x]
        )
        yield pa.record_batch({"matrix": [matrix.tobytes()]})


def _gradient(labels: list[int], weights: np.ndarray, packed: Row) -> np.ndarray:
    matrix = np.frombuffer(packed.matrix).reshape(-1, weights.shape[1] + 1)
    return (_sigmoid(matrix[:, 1:] @ weights.T) - (matrix[:, :1] == labels)).T @ matrix[
        :, 1:
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))
