"""Find columns that tend to be null together, using nullity correlation and hierarchical clustering.

A single scan encodes each row's nulls as a bitmap and counts the rows per distinct bitmap. The remaining steps work on
a column-by-column co-occurrence matrix whose size is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.operators.blocks import (
    Columns,
    aggregate_partition_groups,
    map_blocks,
    vector,
)
from windrow.operators.frames import derive, aggregate_by

BITS_PER_WORD = 32

# Distances within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9


def compute_pairwise_missingness(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return missingness statistics per non-empty group and column pair, with `column_a` sorted before `column_b`.

    `n_both` counts rows where both columns are null, and `n_differ` rows where exactly one is. `pearson` is the
    correlation of their null indicators, or null if either column is always or never null. `merge_step` and
    `merge_distance` record when `average_linkage` first puts the pair in the same cluster, using the square root of
    `n_differ` as the distance between columns.
    """
    names = sorted(columns)
    bit_exprs = [
        f"shiftleft(int({name} IS NULL), {index % BITS_PER_WORD})"
        for index, name in enumerate(names)
    ]
    word_exprs = {
        f"word{i}": " | ".join(bit_exprs[i : i + BITS_PER_WORD])
        for i in range(0, len(bit_exprs), BITS_PER_WORD)
    }
    patterns_df = aggregate_by(
        derive(df, **word_exprs), [*keys, *word_exprs], n="count(*)"
    )
    partials_df = aggregate_partition_groups(
        patterns_df,
        keys,
        partial(_NullCooccurrenceCounter, list(word_exprs), len(names)),
        "cell int, n bigint",
    )
    counts_df = aggregate_by(partials_df, [*keys, "cell"], n="sum(n)", whole="0")

    def compute_pair_stats(_key: dict, matrix: pa.Table) -> Iterator[Columns]:
        counts = np.array(matrix.sort_by("cell")["n"].to_pylist(), object)
        n_rows = counts[-1]
        n_both = counts[:-1].reshape(len(names), -1)
        n_null, (a, b) = n_both.diagonal(), np.triu_indices(len(names), 1)
        n_differ = (n_null[:, None] + n_null - 2 * n_both).astype(np.int64)
        std_products = np.sqrt(
            np.outer(n_null * (n_rows - n_null), n_null * (n_rows - n_null)).astype(
                float
            )
        )[a, b]
        covariances = (n_rows * n_both - np.outer(n_null, n_null)).astype(float)[a, b]
        steps, distances = average_linkage(np.sqrt(n_differ))
        yield {
            "column_a": np.array(names, object)[a],
            "column_b": np.array(names, object)[b],
            "n_both": n_both[a, b],
            "n_differ": n_differ[a, b],
            "pearson": pa.array(
                covariances / np.maximum(std_products, 1), mask=std_products == 0
            ),
            "merge_step": steps[a, b],
            "merge_distance": distances[a, b],
        }

    schema = """column_a string, column_b string, n_both bigint, n_differ bigint, pearson double, merge_step int,
        merge_distance double"""
    return map_blocks(counts_df, [*keys, "whole"], compute_pair_stats, schema).drop(
        "whole"
    )


def average_linkage(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-based step and the distance at which each pair of items is merged into the same cluster.

    Each step merges the two clusters with the smallest mean distance. Ties are broken by lowest item index.
    """
    labels = np.arange(len(distances))
    sums = distances.copy()
    steps = np.zeros(distances.shape, np.int32)
    heights = np.zeros(distances.shape)
    for step in range(1, len(labels)):
        clusters, sizes = np.unique(labels, return_counts=True)
        means = sums[np.ix_(clusters, clusters)] / np.outer(sizes, sizes) + np.diag(
            np.full(len(clusters), np.inf)
        )
        closest_pair = tuple(np.argwhere(means <= means.min() + TIE_TOLERANCE)[0])
        target, source = clusters[list(closest_pair)]
        merge_mask = np.outer(labels == target, labels == source)
        steps[merge_mask | merge_mask.T], heights[merge_mask | merge_mask.T] = (
            step,
            means[closest_pair],
        )
        sums[target] = sums[:, target] = sums[target] + sums[source]
        labels[labels == source] = target
    return steps, heights


class _NullCooccurrenceCounter:
    """Count the rows where both columns are null, for each column pair. The last output cell is the total row count."""

    def __init__(self, word_columns: list[str], n_columns: int):
        self.words = word_columns
        self.both = np.zeros((n_columns, n_columns), np.int64)
        self.n_rows = 0

    def add(self, patterns: pa.Table) -> None:
        bitmaps = np.column_stack([vector(patterns, word) for word in self.words])
        counts = vector(patterns, "n")
        null_mask = np.unpackbits(
            bitmaps.astype("<i4").view(np.uint8),
            axis=1,
            count=len(self.both),
            bitorder="little",
        )
        self.both += (null_mask.T * counts.astype(float) @ null_mask).astype(np.int64)
        self.n_rows += int(counts.sum())

    def results(self) -> Iterator[Columns]:
        yield {
            "cell": np.arange(self.both.size + 1),
            "n": np.append(self.both, self.n_rows),
        }
