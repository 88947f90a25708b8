"""Compute training feature ranges and detect out-of-range values in later inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import attach


def compute_feature_ranges(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    least_rows: int = 1,
) -> DataFrame:
    """Return `train_min` and `train_max` per group and `feature`.

    Groups with fewer than `least_rows` rows and all-null features are excluded.
    """
    bounds = (
        f"'{name}' feature, double(min({name})) train_min, double(max({name})) train_max"
        for name in features
    )
    ranges_df = aggregate_by(
        train_df,
        keys,
        n="count(*)",
        ranges=f"array({', '.join(f'struct({expr})' for expr in bounds)})",
    )
    return (
        ranges_df.filter(f"n >= {least_rows}")
        .selectExpr(*keys, "inline(ranges)")
        .filter("train_min IS NOT NULL")
    )


def outside_ranges(
    df: DataFrame,
    ranges_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return one row per `id` and `feature` whose `feature_value` is out of range by more than `tolerance`.

    `side` is 'below' or 'above'. Ranges are collected into an array per group, so one join covers all features.
    """
    group_ranges_df = aggregate_by(
        ranges_df, keys, ranges="collect_list(struct(feature, train_min, train_max))"
    )
    value_expr = f"CASE feature {' '.join(f'WHEN {name!r} THEN double({name})' for name in features)} END"
    side_expr = f"""CASE WHEN train_min - feature_value > {tolerance}D THEN 'below'
                    WHEN feature_value - train_max > {tolerance}D THEN 'above' END"""
    joined_df = attach(
        df.select("id", *keys, *features), group_ranges_df, keys
    ).selectExpr("id", *keys, *features, "inline(ranges)")
    out_of_range_df = derive(
        derive(joined_df, feature_value=value_expr), side=side_expr
    ).filter("side IS NOT NULL")
    return out_of_range_df.select(
        "id", "feature", *keys, "feature_value", "train_min", "train_max", "side"
    )
