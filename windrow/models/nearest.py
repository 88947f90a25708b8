"""K-nearest-neighbour (KNN) regression built on the neighbour join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.models.algorithms import ALGORITHMS
from windrow.models.learner import Candidate
from windrow.operators.blocks import Columns, columns_ddl
from windrow.operators.frames import derive
from windrow.operators.neighbours import Neighbours, neighbour_join

KNN = ALGORITHMS["KNN"]


def knn_param_expr(name: str) -> str:
    """Build SQL that reads a KNN hyperparameter from the `params` column, or its default. Cheap to evaluate per row."""
    params_with_default = (
        f"concat_ws(';', ';{name}={KNN.parameters[name].default}', params)"
    )
    value_expr = f"substring_index(substring_index({params_with_default}, ';{name}=', -1), ';', 1)"
    return f"floor(double({value_expr}))" if name == "n_neighbors" else value_expr


def average_neighbour_targets(
    neighbours: Neighbours, candidates: Sequence[Candidate]
) -> np.ndarray:
    """Return one column of predictions per candidate, using cumulative sums to cover every `n_neighbors` at once.

    'distance' uses inverse-distance weighting. If any neighbours are at distance 0, they share all the weight equally.
    """
    means = {}
    for weighting in {candidate["weights"] for candidate in candidates}:
        weights = np.ones((1, neighbours.values.shape[1]))
        if weighting == "distance":
            is_exact = neighbours.distances == 0
            weights = np.where(
                is_exact[:, :1],
                is_exact,
                1 / np.where(is_exact, 1, neighbours.distances),
            )
        means[weighting] = (
            (weights * neighbours.values).cumsum(1) / weights.cumsum(1)
        ).T
    return np.array([means[c["weights"]][: c["n_neighbors"]][-1] for c in candidates]).T


def predict_from_neighbours(
    train_df: DataFrame,
    query_df: DataFrame,
    keys: Sequence[str],
    keep_cols: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Return `keys`, `keep_cols` and a `prediction` for each row of `query_df`, from its neighbours in `train_df`.

    `keys` must include `params`. `max_rows` is a known upper bound on a dataset's combined training and query rows.
    """

    def predict(
        key: dict, queries: pa.Table, neighbours: Neighbours
    ) -> Iterator[Columns]:
        prediction = average_neighbour_targets(neighbours, [KNN.parse(key["params"])])[
            :, 0
        ]
        yield {**{name: queries[name] for name in keep_cols}, "prediction": prediction}

    union_df = derive(train_df, is_train="true").unionByName(
        derive(query_df, is_train="false"), allowMissingColumns=True
    )
    search_df = derive(
        union_df,
        is_scored="NOT is_train",
        n_neighbors=knn_param_expr("n_neighbors"),
        metric=knn_param_expr("metric"),
    )
    schema = f"{columns_ddl(query_df, keep_cols)}, prediction double"
    predictions = neighbour_join(
        search_df, [*keys, "n_neighbors", "metric"], predict, schema, most_rows=max_rows
    )
    return predictions.drop("n_neighbors", "metric")
