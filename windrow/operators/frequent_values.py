"""Find each group's exact most frequent and most extreme values, avoiding a full count where possible.

Each task maintains a bounded-size sketch per group (Misra and Gries, 1982), and sketches are merged by addition
(Agarwal et al., 2012). The merged counts are underestimates with a known error bound, `slack`, of at most
group size / (`capacity` + 1). If the lowest of the top-N counts exceeds that bound, only the few values that could be
in the top N are recounted. Otherwise the sketch is inconclusive, and all of that group's values are counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.operators.blocks import Columns, aggregate_partition_groups
from windrow.operators.frames import (
    derive,
    explode_variants,
    top_n_per_group,
    over_clause,
    aggregate_by,
)
from windrow.operators.lookup import LookupTable, attach
from windrow.runtime import materialise

N_FREQUENT, N_EXTREME = 10, 5
SKETCH_CAPACITY = 1 << 15


def notable_values(
    cells: DataFrame,
    keys: Sequence[str],
    n_frequent: int = N_FREQUENT,
    n_extreme: int = N_EXTREME,
    capacity: int = SKETCH_CAPACITY,
    variables: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's top distinct non-null `value`s for each `kind`: 'frequent', 'lowest' and 'highest'.

    Each row has a 1-based rank `place`, the `observed_value`, its exact count `n_values`, and its `share_pct` of all the
    group's rows, including nulls. Frequency ties are broken by ascending value. `capacity` does not affect the result.

    If `variables` is given, those columns are unpivoted and each forms its own group, identified by `variable`.
    If `weight` is given, the input is pre-aggregated with counts in that column, so no sketches are needed.
    """
    base_columns = [*keys, f"{weight or 1} AS n"]
    group_keys = [*keys, "variable"] if variables else keys
    variants = [{"variable": f"'{name}'", "value": name} for name in variables]
    long_df = (
        explode_variants(cells, base_columns, variants)
        if variables
        else cells.selectExpr(*base_columns, "value")
    )
    non_null_df = long_df.filter("value IS NOT NULL")
    if weight:
        recount_df = attach(
            non_null_df, aggregate_by(long_df, group_keys, n_rows="sum(n)"), group_keys
        )
    else:
        group_stats, candidates = find_candidate_values(
            cells, keys, n_frequent, n_extreme, capacity, variables
        )
        flagged_df = attach(
            non_null_df,
            derive(candidates, is_listed="true"),
            [*group_keys, "value"],
            "left",
        )
        recount_df = group_stats.attach(flagged_df).filter("is_listed OR NOT is_proven")
    counts = materialise(
        aggregate_by(
            recount_df, [*group_keys, "value"], n="sum(n)", n_rows="max(n_rows)"
        )
    )
    output_columns = (
        "kind",
        "place",
        "value AS observed_value",
        "n AS n_values",
        "100D * n / n_rows AS share_pct",
    )
    return _select_top_values(counts, group_keys, n_frequent, n_extreme).selectExpr(
        *group_keys, *output_columns
    )


def find_candidate_values(
    cells: DataFrame,
    keys: Sequence[str],
    n_frequent: int,
    n_extreme: int,
    capacity: int,
    variables: Sequence[str] = (),
) -> tuple[LookupTable, DataFrame]:
    """Sketch the input in one pass and return per-group statistics and the candidate values to recount.

    The statistics include `n_rows`, the error bound `slack`, and `is_proven`, which is true if the candidates suffice.
    """
    schema = "_column string, value double, n bigint, n_rows bigint, slack bigint"
    columns = variables or ["value"]
    sketches = aggregate_partition_groups(
        cells.select(*keys, *columns),
        keys,
        partial(_ColumnSketches, columns, capacity, n_extreme),
        schema,
    )
    if variables:
        sketches = sketches.withColumnRenamed("_column", "variable")
        keys = [*keys, "variable"]
    merged_df = materialise(
        aggregate_by(
            sketches,
            [*keys, "value"],
            n="sum(n)",
            n_rows="sum(n_rows)",
            slack="sum(slack)",
        )
    )
    counts = merged_df.filter("value IS NOT NULL").select(*keys, "value", "n")
    totals = merged_df.filter("value IS NULL")
    top_counts = top_n_per_group(counts, keys, ["n DESC"], n_frequent)
    thresholds = aggregate_by(
        top_counts, keys, bar=f"IF(count(*) = {n_frequent}, min(n), 0)"
    )
    group_stats = LookupTable(
        derive(
            totals.drop("value", "n").join(thresholds, keys),
            is_proven="slack = 0 OR bar > slack",
        ),
        keys,
    )
    candidates = (
        group_stats.attach(counts)
        .filter("is_proven AND n + slack >= bar")
        .select(*keys, "value")
    )
    return (
        group_stats,
        candidates.union(
            _select_top_values(counts, keys, 0, n_extreme).select(*keys, "value")
        ).distinct(),
    )


def _select_top_values(
    counts: DataFrame, keys: Sequence[str], n_frequent: int, n_extreme: int
) -> DataFrame:
    def select_top(kind: str, n: int, *order_by: str) -> DataFrame:
        return derive(
            counts,
            kind=f"'{kind}'",
            place=f"row_number() {over_clause(keys, *order_by)}",
        ).filter(f"place <= {n}")

    extremes = select_top("lowest", n_extreme, "value"), select_top(
        "highest", n_extreme, "value DESC"
    )
    return reduce(
        DataFrame.union, extremes, select_top("frequent", n_frequent, "n DESC", "value")
    )


class _ColumnSketches:
    """One `_FrequencySketch` per column, so a row's keys are serialised to Python only once for all its values."""

    def __init__(self, columns: Sequence[str], capacity: int, n_extreme: int):
        self.by_column = {
            name: _FrequencySketch(capacity, n_extreme) for name in columns
        }

    def add(self, batch: pa.Table) -> None:
        for name, sketch in self.by_column.items():
            sketch.add(batch[name])

    def results(self) -> Iterator[Columns]:
        for name, sketch in self.by_column.items():
            for batch in sketch.results():
                yield batch | {
                    "_column": pa.repeat(name, len(next(iter(batch.values()))))
                }


class _FrequencySketch:
    """A Misra-Gries sketch of up to `capacity` values, each undercounted by at most `slack`. Also tracks the extremes."""

    def __init__(self, capacity: int, n_extreme: int):
        self.capacity = capacity
        self.n_extreme = n_extreme
        self.values = self.counts = self.extremes = np.zeros(0)
        self.n_rows = self.slack = 0
        self.waiting: list[np.ndarray] = []

    def add(self, values: pa.ChunkedArray) -> None:
        self.n_rows += len(values)
        self.waiting.append(values.drop_null().to_numpy())
        if self.n_rows % self.capacity < len(values):
            self._take_in()

    def results(self) -> Iterator[Columns]:
        self._take_in()
        yield {"value": self.values, "n": self.counts}
        yield {"value": self.extremes, "n": np.zeros(len(self.extremes))}
        yield {"n_rows": [self.n_rows], "slack": [self.slack]}

    def _take_in(self) -> None:
        """Merge the buffered values. If over capacity, decrement all counts by the largest count that doesn't fit."""
        values, counts = np.unique(
            np.concatenate([self.values, *self.waiting]), return_counts=True
        )
        counts[np.searchsorted(values, self.values)] += self.counts.astype(np.int64) - 1
        self.extremes, self.waiting = (
            self._ends(np.union1d(self.extremes, self._ends(values))),
            [],
        )
        decrement = (
            int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            if len(counts) > self.capacity
            else 0
        )
        self.values, self.counts, self.slack = (
            values[counts > decrement],
            counts[counts > decrement] - decrement,
            self.slack + decrement,
        )

    def _ends(self, sorted_values: np.ndarray) -> np.ndarray:
        return np.union1d(
            sorted_values[: self.n_extreme], sorted_values[::-1][: self.n_extreme]
        )
