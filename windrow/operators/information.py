"""Score and rank features by their mutual information with a target, in nats.

The k-nearest-neighbour (k-NN) method is the first estimator of Kraskov, Stoegbauer and Grassberger (2004).
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.statistics import spread, has_multiple_values
from windrow.functions.values import string_array_literal
from windrow.operators.blocks import (
    Columns,
    GroupsBySize,
    matrix,
    split_by_size,
    vector,
)
from windrow.operators.frames import derive, over_clause, aggregate_by
from windrow.operators.information_cells import estimate_in_cells, strict_radius
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.ordering import value_distribution
from windrow.operators.point_search import compute_self_knn_distances
from windrow.runtime import materialise

N_NEIGHBOURS = 3

# Scale of the tie-breaking jitter, in standard deviations.
JITTER_SCALE = 1e-9


def rank_features(
    scores_df: DataFrame, keys: Sequence[str], by: str = "score"
) -> DataFrame:
    """Add a 1-based `rank` by descending score within each group, breaking ties by feature name."""
    return derive(
        scores_df, rank=f"row_number() {over_clause(keys, f'{by} DESC', 'feature')}"
    )


def knn_mutual_information(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Estimate k-NN mutual information from all rows of each group.

    Returns `feature`, `n_rows`, `score` and `seconds`. Scores are rounded to six decimals so that tie-breaking doesn't
    depend on how a group is split into blocks. `seconds` is the neighbour search time, summed across tasks.
    """
    groups = split_by_size(df.select(*keys, "id", *features, target), keys, max_rows)
    estimates_df = _estimate_per_block(groups, keys, features, target)
    if groups.large is not None:
        estimates_df = estimates_df.unionByName(
            _estimate_across_blocks(groups.large, keys, features, target)
        )
    return derive(estimates_df, score="round(greatest(score, 0D), 6)")


def binned_mutual_information(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    n_bins: int = 10,
) -> DataFrame:
    """Compute a mutual information `score` per group and `feature` from the joint counts of exact quantile bins.

    No jitter is added. Values are rounded to nine decimals, and equal values share a bin.
    """
    columns = [*features, target]
    rounded_df = materialise(
        df.selectExpr(
            *keys, *(f"round(double({name}), 9) AS {name}" for name in columns)
        )
    )
    values_df = rounded_df.selectExpr(
        *keys, f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    ranked_df = derive(
        value_distribution(values_df, [*keys, "position"], "value"),
        bin=f"{n_bins} * n_before DIV n_total",
    )
    edges_df = aggregate_by(ranked_df, [*keys, "position", "bin"], edge="min(value)")
    edge_exprs = ", ".join(
        f"collect_list(IF(position = {position}, edge, NULL))"
        for position in range(len(columns))
    )

    def bin_expr(value: str, position: str) -> str:
        return " + ".join(
            f"IF(get(edges[{position}], {i}) <= {value}, 1, 0)" for i in range(n_bins)
        )

    with_edges_df = attach(
        rounded_df, aggregate_by(edges_df, keys, edges=f"array({edge_exprs})"), keys
    )
    binned_df = derive(with_edges_df, b=bin_expr(target, str(len(features))))
    pairs_df = binned_df.selectExpr(
        *keys,
        "edges",
        "b",
        f"posexplode(array({', '.join(features)})) AS (position, value)",
    )
    feature_keys = [*keys, "position"]
    joint_counts_df = derive(
        aggregate_by(
            derive(pairs_df, a=bin_expr("value", "position")),
            [*feature_keys, "a", "b"],
            n="double(count(*))",
        ),
        total=f"sum(n) {over_clause(feature_keys)}",
        n_a=f"sum(n) {over_clause([*feature_keys, 'a'])}",
        n_b=f"sum(n) {over_clause([*feature_keys, 'b'])}",
    )
    scores_df = aggregate_by(
        joint_counts_df,
        feature_keys,
        score="sum(n / total * ln(n * total / (n_a * n_b)))",
    )
    return scores_df.selectExpr(
        *keys, f"{string_array_literal(features)}[position] AS feature", "score"
    )


def _estimate_per_block(
    groups: GroupsBySize, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    def estimate_block(_key: dict, block: pa.Table) -> Iterator[Columns]:
        block = block.sort_by("id")
        for name in features:
            pair = np.column_stack([vector(block, name), vector(block, target)])
            score, seconds = _estimate_mutual_information(
                pair.astype(np.float64), matrix(block, "_noise")
            )
            yield {
                "feature": [name],
                "n_rows": [block.num_rows],
                "score": [score],
                "seconds": [seconds],
            }

    schema = "feature string, n_rows bigint, score double, seconds double"
    return groups.map_small(
        keys,
        estimate_block,
        schema,
        waves=2,
        _noise=f"array({_jitter_expr('a')}, {_jitter_expr('b')})",
    )


def _jitter_expr(salt: str) -> str:
    return f"{JITTER_SCALE}D * xxhash64(id, '{salt}') / pow(2, 64)"


def _estimate_mutual_information(
    pair: np.ndarray, jitter: np.ndarray
) -> tuple[float, float]:
    n = len(pair)
    if (pair.min(0) == pair.max(0)).any():
        return 0.0, 0.0
    k = min(N_NEIGHBOURS, n - 1)
    # Cast to float32 to drop the low-order digits, which depend on summation order.
    points = (pair - pair.mean(0).astype(np.float32)) / pair.std(0).astype(
        np.float32
    ) + jitter
    start_time = time.thread_time()
    radius = compute_self_knn_distances(points, k + 1, "chebyshev")[:, -1]
    seconds = time.thread_time() - start_time
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, n))]) - np.euler_gamma
    )
    score = digamma[n] + digamma[k]
    for axis_values in points.T:
        order = np.argsort(axis_values)
        coords = axis_values[order]
        radii = strict_radius(radius[order], coords)
        score -= digamma[
            np.searchsorted(coords, coords + radii, "right")
            - np.searchsorted(coords, coords - radii)
        ].mean()
    return score, seconds


def _estimate_across_blocks(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Compute the same estimate as `_estimate_mutual_information` for groups that span multiple blocks."""
    axes = [f"_axis{position}" for position in range(len(features) + 1)]
    axis_exprs = (
        f"double({name}) AS {axis}" for name, axis in zip([*features, target], axes)
    )
    values_df = df.selectExpr(*keys, "id", "block", *axis_exprs)
    position_exprs = (
        f"IF({has_multiple_values(axis)} AND {has_multiple_values(axes[-1])}, {i}, NULL)"
        for i, axis in enumerate(axes[:-1])
    )
    group_stats = aggregate_by(
        values_df,
        keys,
        n_rows="count(*)",
        n_blocks="max(block) + 1",
        positions=f"array_compact(array({', '.join(position_exprs)}))",
        **{f"{axis}_mean": f"float(avg({axis}))" for axis in axes},
        **{f"{axis}_spread": f"float({spread(axis)})" for axis in axes},
    )
    group_stats = LookupTable(
        derive(group_stats, sample="monotonically_increasing_id()"), keys
    )
    jitter_exprs = [_jitter_expr("a")] * len(features) + [_jitter_expr("b")]
    coordinates = ", ".join(
        f"({axis} - {axis}_mean) / {axis}_spread + {jitter}"
        for axis, jitter in zip(axes, jitter_exprs)
    )
    estimates_df = estimate_in_cells(
        derive(group_stats.attach(values_df), x=f"array({coordinates})"), N_NEIGHBOURS
    )
    features_df = group_stats.table.selectExpr(
        "*", f"posexplode({string_array_literal(features)}) AS (position, feature)"
    )
    scores_df = features_df.join(estimates_df, ["sample", "position"], "left")
    return scores_df.selectExpr(
        *keys,
        "feature",
        "n_rows",
        "coalesce(score, 0D) AS score",
        "coalesce(seconds, 0D) AS seconds",
    )
