"""Compute exact Kendall's tau-b for groups of any size, without enumerating pairs of observations.

Quantiles partition the plane of two variables into a grid. Any two points share a row, share only a column, or lie in
cells whose positions alone determine their order. The count is therefore a sum over subproblems of the same kind: each
row, each column with row numbers in place of values, and the grid of cell counts. A task solves a subproblem by
counting inversions. Subproblems that are still too large are split recursively.

Points are packed into binary chunks, so Spark shuffles one row per chunk and band rather than one per point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.values import string_array_literal
from windrow.operators.blocks import (
    Columns,
    map_blocks,
    map_partition_groups,
    map_rows,
    vector,
)
from windrow.operators.frames import aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.runtime import block_rows, materialise

# A point is only two numbers, so a task can process several blocks at once. Bands target half that size.
BLOCKS_PER_PROBLEM = 8
SAMPLES_PER_PROBLEM = 128
MAX_SPLITS = 511

# A `problem` is identified by its enclosing bands, such as 'a4b10'; the root problem is ''.
_CHUNK_SCHEMA = "problem string, n bigint, probes binary, points binary"
_COUNTS_SCHEMA = "n bigint, net double, untied_a double, untied_b double"


def kendall_tau(
    observations: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    most_cuts: int = MAX_SPLITS,
) -> DataFrame:
    """Compute `kendall_tau` per group and column pair, over the `n_pairs` rows where both columns are non-null.

    The result is null if either column is constant over those rows. Column pairs with no such rows are omitted.
    `most_cuts` caps the number of split points per axis and level, and does not affect the result.
    """
    column_pairs = list(combinations(columns, 2))
    pair_keys = [*keys, "pair"]
    limit = BLOCKS_PER_PROBLEM * block_rows(observations.sparkSession)

    def pack_column_pairs(_key: dict, batch: pa.Table) -> Iterator[Columns]:
        values_and_masks = [
            (column.to_numpy(), column.is_valid().to_numpy())
            for column in batch.columns
        ]
        for pair_index, ((a, a_valid), (b, b_valid)) in enumerate(
            combinations(values_and_masks, 2)
        ):
            if (both_valid := a_valid & b_valid).any():
                yield _pack_chunks(
                    {"": np.stack([a[both_valid], b[both_valid]])}, limit
                ) | {"pair": [pair_index]}

    values_df = observations.selectExpr(
        *keys, *(f"double({name}) AS _side{i}" for i, name in enumerate(columns))
    )
    n_non_null = " + ".join(f"int(_side{i} IS NOT NULL)" for i in range(len(columns)))
    valid_df = values_df.filter(
        " AND ".join([f"{n_non_null} > 1", *(f"{key} IS NOT NULL" for key in keys)])
    )
    chunks = map_partition_groups(
        valid_df, keys, pack_column_pairs, f"pair int, {_CHUNK_SCHEMA}", limit // 2
    )
    # Points that differ in `a` lie in different rows of a grid, or differ within their row; likewise `b` and columns.
    totals = aggregate_by(
        _solve_subproblems(chunks, pair_keys, limit, most_cuts),
        pair_keys,
        n_pairs="sum(IF(problem = '', n, 0))",
        net="sum(net)",
        untied="sum(IF(contains(problem, 'b'), 0, untied_a)) * sum(IF(contains(problem, 'a'), 0, untied_b))",
    )
    name_exprs = (
        f"{string_array_literal(names)}[pair] AS {alias}"
        for alias, names in zip(("var_a", "var_b"), zip(*column_pairs))
    )
    tau_expr = "IF(untied > 0, greatest(-1D, least(1D, net / sqrt(untied))), NULL) AS kendall_tau"
    return totals.selectExpr(*keys, *name_exprs, "n_pairs", tau_expr)


def net_concordance(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted number of concordant pairs minus discordant pairs in `a` and `b`."""
    b, a = sorted(
        (np.unique(values, return_inverse=True)[1] for values in (a, b)), key=np.max
    )
    points, inverse = np.unique(a << 32 | b, return_inverse=True)
    a, b, weights = (
        points >> 32,
        (points & (1 << 32) - 1).astype(np.int32),
        np.bincount(inverse, weights),
    )
    tied = (
        sum((np.bincount(ranks, weights) ** 2).sum() for ranks in (a, b))
        - weights @ weights
    )
    return (weights.sum() ** 2 - tied) / 2 - 2 * _count_inversions(b, weights)


def _count_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Count weighted inversions with an MSD radix sort. A pair is counted at the highest bit where its ranks differ."""
    inversions = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_high = ranks & 1 << bit > 0
        prefix = ranks >> bit + 1
        high = weights * is_high
        low = weights - high
        high_cumsum = high.cumsum()
        starts = np.flatnonzero(np.diff(prefix, prepend=-1))
        inversions += low @ high_cumsum - np.add.reduceat(low, starts) @ (
            high_cumsum[starts] - high[starts]
        )
        order = np.concatenate([np.flatnonzero(~is_high), np.flatnonzero(is_high)])
        ranks = ranks.take(order)
        weights = weights.take(order)
    return inversions


def _solve_subproblems(
    pieces: DataFrame, pair_keys: Sequence[str], limit: int, most_cuts: int
) -> DataFrame:
    """Count pairs in each grid and each subproblem of at most `limit` points. Their net concordances sum to the total."""
    problem_keys = [*pair_keys, "problem"]
    results = []
    chunk_metadata = pieces.drop("points")
    choose_splits = partial(_choose_split_points, limit, most_cuts)

    def solve(chunks: DataFrame) -> DataFrame:
        return map_blocks(
            chunks.select(*problem_keys, "points"),
            problem_keys,
            _count_point_pairs,
            _COUNTS_SCHEMA,
            waves=4,
        )

    while True:
        splits = LookupTable(
            map_blocks(
                chunk_metadata,
                problem_keys,
                choose_splits,
                "a_cuts binary, b_cuts binary",
            ),
            problem_keys,
        )
        n_problems, n_oversized = splits.table.selectExpr(
            "count(*)", "count(a_cuts)"
        ).first()
        if not n_oversized:
            return reduce(DataFrame.unionByName, results, solve(pieces))
        chunks_with_splits = splits.attach(pieces)
        oversized_df = chunks_with_splits.filter("a_cuts IS NOT NULL")
        oversized_df = materialise(oversized_df) if results else oversized_df
        if n_oversized < n_problems:
            results.append(solve(chunks_with_splits.filter("a_cuts IS NULL")))
        partitioned_df = map_rows(
            oversized_df,
            pair_keys,
            partial(_partition_by_band, limit),
            f"{_CHUNK_SCHEMA}, a_band int, b_band int",
        )
        metadata_df = materialise(partitioned_df.drop("points"))
        cells = aggregate_by(
            metadata_df.filter("probes IS NULL"),
            [*problem_keys, "a_band", "b_band"],
            n="sum(n)",
        )
        results.append(
            map_blocks(cells, problem_keys, _count_grid_pairs, _COUNTS_SCHEMA)
        )
        pieces, chunk_metadata = (
            df.filter("probes IS NOT NULL") for df in (partitioned_df, metadata_df)
        )


def _pack_chunks(problems: dict[str, np.ndarray], limit: int) -> Columns:
    """Serialise each problem's points to bytes, with an evenly spaced sample in `probes`."""
    stride = max(limit // SAMPLES_PER_PROBLEM, 1)
    return {
        "problem": list(problems),
        "n": [points.shape[1] for points in problems.values()],
        "probes": [points[:, ::stride].tobytes() for points in problems.values()],
        "points": [points.tobytes() for points in problems.values()],
    }


def _unpack_chunks(pieces: Iterable[pa.Scalar]) -> np.ndarray:
    return np.hstack(
        [np.frombuffer(chunk.as_buffer()).reshape(2, -1) for chunk in pieces]
    )


def _choose_split_points(
    limit: int, most_cuts: int, _key: dict, pieces: pa.Table
) -> Iterator[Columns]:
    """Yield split points, or nulls if the problem fits in a task. Splits only balance load, so sample quantiles suffice."""
    n_points = int(vector(pieces, "n").sum())
    splits = [None, None]
    if n_points > limit:
        samples = np.sort(_unpack_chunks(pieces["probes"]))
        n_splits = min(2 * n_points // limit, most_cuts)
        indices = np.arange(1, n_splits + 1) * samples.shape[1] // (n_splits + 1)
        splits = [
            np.unique(axis_samples[indices]).tobytes() for axis_samples in samples
        ]
    yield {"a_cuts": splits[:1], "b_cuts": splits[1:]}


def _partition_by_band(limit: int, _key: dict, piece: dict) -> Iterator[Columns]:
    """Count a chunk's points per cell, and assign each point to its row and column subproblems.

    Even bands hold values between two split points; odd bands hold values equal to a split point. Odd bands contain
    only ties and need no subproblem. Any value frequent enough to cause skew gets its own odd band.
    """

    def assign_bands(values: np.ndarray, axis: str) -> np.ndarray:
        splits = np.frombuffer(piece[f"{axis}_cuts"].as_py())
        return np.searchsorted(splits, values) + np.searchsorted(
            splits, values, "right"
        )

    problem, (a, b) = piece["problem"].as_py(), _unpack_chunks([piece["points"]])
    a_band = assign_bands(a, "a")
    b_band = assign_bands(b, "b")
    cells, n = np.unique(a_band << 32 | b_band, return_counts=True)
    yield {
        "problem": pa.repeat(problem, len(n)),
        "a_band": cells >> 32,
        "b_band": cells & (1 << 32) - 1,
        "n": n,
    }
    for axis, band, points in (("a", a_band, (a, b)), ("b", b_band, (a_band, b))):
        order = np.argsort(band.astype(np.min_scalar_type(band.max())), kind="stable")
        chunks = enumerate(
            np.split(
                np.stack(points).take(order, axis=1), np.bincount(band).cumsum(), axis=1
            )
        )
        yield _pack_chunks(
            {
                f"{problem}{axis}{i}": chunk
                for i, chunk in chunks
                if chunk.size and i % 2 == 0
            },
            limit,
        )


def _count_point_pairs(_key: dict, pieces: pa.Table) -> Iterator[Columns]:
    a, b = _unpack_chunks(pieces["points"])
    yield _count_pairs(a, b, np.ones(len(a), np.int64))


def _count_grid_pairs(_key: dict, cells: pa.Table) -> Iterator[Columns]:
    yield _count_pairs(*(vector(cells, name) for name in ("a_band", "b_band", "n")))


def _count_pairs(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> Columns:
    def count_untied_pairs(values: np.ndarray) -> float:
        ties = np.bincount(pa.array(values + 0.0).dictionary_encode().indices, weights)
        return ties @ (weights.sum() - ties) / 2

    net = net_concordance(a, b, weights)
    return {
        "n": [weights.sum()],
        "net": [net],
        "untied_a": [count_untied_pairs(a)],
        "untied_b": [count_untied_pairs(b)],
    }
