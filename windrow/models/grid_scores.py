"""Evaluate every candidate in a hyperparameter grid on all training sets in a single query plan.

Each task aggregates its predictions into error sums, so the input rows are never exploded per candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.statistics import cape
from windrow.functions.values import finite_or_null, string_array_literal
from windrow.models.algorithms import ALGORITHMS, Grid, format_grid
from windrow.models.learner import Learner, ModelPart, DatasetProfile, predict_all
from windrow.models.nearest import average_neighbour_targets, knn_param_expr
from windrow.models.recipes import restore
from windrow.models.training import apply_models, fit_distributed, fit_local
from windrow.operators.blocks import Columns, matrix, split_by_size, vector
from windrow.operators.cells import SpatialPartitions
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.neighbours import Neighbours, search_cells, search_steps
from windrow.runtime import run_concurrently

_ROWS_PER_CHUNK = 2048

_ERROR_SUMS_SCHEMA = """candidate int, candidate_params string, is_train boolean, n bigint, squared double, absolute double,
    energy double, absolute_energy double, scatter double, least double, most double, seconds double"""
_STEP_SUMS_SCHEMA = f"step int, {_ERROR_SUMS_SCHEMA}"

_TOTAL_SUM_OF_SQUARES = (
    "sum(scatter) + sum(energy * energy / n) - sum(energy) * sum(energy) / sum(n)"
)
_METRICS = {
    "rmse": "sqrt(sum(squared) / sum(n))",
    "mae": "sum(absolute) / sum(n)",
    "r2": f"IF(min(least) < max(most), 1 - try_divide(sum(squared), {_TOTAL_SUM_OF_SQUARES}), NULL)",
    "cape": cape("sum(absolute)", "sum(energy)", "sum(absolute_energy)"),
}


def score_grid(
    examples: DataFrame,
    keys: Sequence[str],
    alg: str,
    grid: Grid,
    max_rows: int | None = None,
) -> DataFrame:
    """Fit every candidate on each dataset's `is_train` rows and evaluate it on the `is_scored` rows.

    Hyperparameters not in the grid are read from the `params` key, if present. If `y` is transformed, `examples` must
    also have `target` and `production` columns. Returns one row per dataset, `candidate` and `is_train`, with `n_rows`,
    the metrics and `fit_seconds`: the task time for the dataset's entire grid, or 0 for KNN, which needs no fitting.
    """
    return score_learning_curve(
        derive(examples, first_step="1"), keys, alg, grid, 1, max_rows
    ).drop("step")


def score_grids(
    examples: DataFrame,
    keys: Sequence[str],
    grids: Mapping[str, Grid],
    max_rows: int | None = None,
) -> DataFrame:
    """Compute `score_grid` for each `alg` in `grids`, counting, materialising and shuffling the examples only once."""
    scores = _score(derive(examples, first_step="1"), keys, grids, 1, max_rows)
    return scores.drop("step").withColumnRenamed("_alg", "alg")


def score_learning_curve(
    examples: DataFrame,
    keys: Sequence[str],
    alg: str,
    grid: Grid,
    n_steps: int,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute `score_grid` for each `step` from 1 to `n_steps`, using the rows with `first_step <= step`.

    All steps share one shuffle. Datasets that fit in one block are scored without transferring a model between tasks.
    """
    return _score(examples, keys, {alg: grid}, n_steps, max_rows).drop("_alg")


def _score(
    examples: DataFrame,
    keys: Sequence[str],
    grids: Mapping[str, Grid],
    n_steps: int,
    max_rows: int | None,
) -> DataFrame:
    scorers = {alg: _GridScorer(alg, grid) for alg, grid in grids.items()}

    def score_small_dataset(key: dict, rows: pa.Table) -> Iterator[Columns]:
        rows = rows.drop_columns(list(key)).sort_by("id")
        for alg, scorer in scorers.items():
            for sums in scorer.within_task(key, rows, range(1, n_steps + 1)):
                yield {**sums, "_alg": pa.repeat(alg, len(sums["candidate"]))}

    def score_large_datasets(alg: str) -> DataFrame:
        return derive(
            scorers[alg].across_tasks(
                datasets.large, group_keys, datasets.most_blocks, n_steps
            ),
            _alg=f"'{alg}'",
        )

    group_keys = list(dict.fromkeys([*keys, "params"]))
    target_cols = ["target", "production"] if "target" in examples.columns else []
    examples = examples if "params" in keys else derive(examples, params="''")
    examples = examples.select(
        *group_keys, "id", "x", "y", "is_train", "is_scored", "first_step", *target_cols
    )
    datasets = split_by_size(examples, group_keys, max_rows)
    sums = datasets.map_small(
        group_keys, score_small_dataset, f"{_STEP_SUMS_SCHEMA}, _alg string", waves=4
    )
    if datasets.large is not None:
        large_sums = run_concurrently(
            examples.sparkSession,
            *(partial(score_large_datasets, alg) for alg in scorers),
        )
        sums = reduce(DataFrame.unionByName, large_sums, sums)

    score_keys = [*keys, "_alg", "step", "candidate", "candidate_params", "is_train"]
    scores = aggregate_by(
        sums, score_keys, n_rows="sum(n)", **_METRICS, fit_seconds="max(seconds)"
    )
    return derive(scores, **{name: finite_or_null(name) for name in _METRICS})


class _GridScorer:
    """Computes per-dataset error sums for every candidate in a grid."""

    def __init__(self, alg: str, grid: Grid):
        self.algorithm, self.grid = ALGORITHMS[alg], grid
        self.spelled = np.array(format_grid(grid), dtype=object)

    def within_task(
        self, key: dict, rows: pa.Table, steps: Sequence[int]
    ) -> Iterator[Columns]:
        """Yield the error sums at each of `steps` for a dataset that fits in one task."""
        if self.algorithm.learner:
            train_rows = rows.filter(rows["is_train"])
            eval_rows = rows.filter(rows["is_scored"])
            for step in steps:
                model = fit_local(
                    key,
                    train_rows.filter(vector(train_rows, "first_step") <= step),
                    self._start,
                )
                yield from self._by_model(key | {"step": step}, model, eval_rows)
            return
        candidates = self.algorithm.candidates(self.grid, key["params"])
        for metric in {candidate["metric"] for candidate in candidates}:
            search_key = key | {
                "metric": metric,
                "n_neighbors": max(c["n_neighbors"] for c in candidates),
            }
            for step, queries, neighbours in search_steps(search_key, rows, steps):
                yield from self._by_neighbours(
                    search_key | {"step": step}, queries, neighbours
                )

    def across_tasks(
        self, blocked_df: DataFrame, keys: Sequence[str], max_blocks: int, n_steps: int
    ) -> DataFrame:
        """Compute partial error sums for datasets that span multiple blocks."""
        examples = blocked_df.drop("block")
        if self.algorithm.learner:
            models = fit_distributed(
                blocked_df.filter("is_train"), keys, self._start, n_steps
            )
            return apply_models(
                models,
                examples.filter("is_scored"),
                keys,
                self._by_model,
                _ERROR_SUMS_SCHEMA,
                ["step"],
            )
        search_exprs = {
            "n_neighbors": (
                str(max(self.grid["n_neighbors"]))
                if "n_neighbors" in self.grid
                else knn_param_expr("n_neighbors")
            ),
            "metric": (
                f"explode({string_array_literal(self.grid['metric'])})"
                if "metric" in self.grid
                else knn_param_expr("metric")
            ),
        }
        partitions = SpatialPartitions(
            derive(examples, **search_exprs), [*keys, *search_exprs], max_blocks
        )
        return search_cells(
            partitions, self._by_neighbours, _STEP_SUMS_SCHEMA, n_steps=n_steps
        ).drop(*search_exprs)

    def _start(self, key: dict, profile: DatasetProfile) -> Learner:
        return self.algorithm.learner(
            self.algorithm.candidates(self.grid, key["params"]), profile
        )

    def _by_model(
        self, key: dict, model: list[ModelPart], rows: pa.Table
    ) -> Iterator[Columns]:
        rows = rows.filter(vector(rows, "first_step") <= key["step"])
        if not rows.num_rows:
            return
        # Sort similar rows into the same chunk so that a forest only looks up each of its cells once.
        rows = rows.take(np.argsort(matrix(rows)[:, 0]))
        x = matrix(rows)

        def predict(chunk: np.ndarray) -> np.ndarray:
            return predict_all(self.algorithm.learner, model, x[chunk])

        yield from self._sums(
            rows,
            predict,
            np.arange(len(self.spelled)),
            key["step"],
            float(model[0]["seconds"]),
        )

    def _by_neighbours(
        self, key: dict, queries: pa.Table, neighbours: Neighbours
    ) -> Iterator[Columns]:
        candidates = self.algorithm.candidates(self.grid, key["params"])
        selected = {
            index: c
            for index, c in enumerate(candidates)
            if c["metric"] == key["metric"]
        }

        def predict(chunk: np.ndarray) -> np.ndarray:
            return average_neighbour_targets(
                Neighbours(*(arr[chunk] for arr in neighbours)), list(selected.values())
            )

        return self._sums(
            queries, predict, np.array(list(selected)), key["step"], seconds=0.0
        )

    def _sums(
        self,
        rows: pa.Table,
        predict: Callable,
        candidate_indices: np.ndarray,
        step: int,
        seconds: float,
    ) -> Iterator[Columns]:
        """Yield train and test error sums separately. `predict` maps row indices to a column per listed candidate."""
        target = rows["target"][0].as_py() if "target" in rows.column_names else None
        production = vector(rows, "production" if target else "y")
        train_mask = vector(rows, "is_train")
        for is_train in np.unique(train_mask):
            row_indices = np.flatnonzero(train_mask == is_train)
            sq_error = 0
            abs_error = 0
            for start in range(0, len(row_indices), _ROWS_PER_CHUNK):
                chunk = row_indices[start : start + _ROWS_PER_CHUNK]
                errors = restore(predict(chunk), target) - production[chunk, None]
                sq_error = sq_error + np.einsum("ij,ij->j", errors, errors)
                abs_error = abs_error + np.abs(errors).sum(0)
            actual = production[row_indices]
            common_fields = {
                "step": step,
                "is_train": is_train,
                "n": len(actual),
                "energy": actual.sum(),
                "absolute_energy": np.abs(actual).sum(),
                "scatter": actual.var() * len(actual),
                "least": actual.min(),
                "most": actual.max(),
                "seconds": seconds,
            }
            yield {
                "candidate": candidate_indices,
                "candidate_params": self.spelled[candidate_indices],
                "squared": sq_error,
                "absolute": abs_error,
                **{
                    name: np.full(len(candidate_indices), value)
                    for name, value in common_fields.items()
                },
            }
