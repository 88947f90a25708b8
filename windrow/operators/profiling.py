"""Descriptive statistics for comparing the reliability of weather models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from windrow.functions.statistics import correlation, has_multiple_values
from windrow.functions.wind import wind_speed
from windrow.operators.frames import derive, explode_variants, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.operators.ordering import quantile, running_totals
from windrow.runtime import run_concurrently, materialise

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile(
    cells: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str = "1",
) -> DataFrame:
    """Compute exact counts, moments and quantiles of `value` per group. Each row counts as `weight` observations.

    The input is scanned once to build value counts, from which all statistics are derived.
    """
    counts = materialise(aggregate_by(cells, [*keys, "value"], n=f"sum({weight})"))
    n_values = "sum(IF(value IS NULL, 0, n))"
    totals = LookupTable(
        aggregate_by(
            counts,
            keys,
            n_values=n_values,
            n_missing=f"sum(n) - {n_values}",
            n_distinct="count(value)",
            n_zeros="sum(IF(value = 0, n, 0))",
            mean=f"IF({has_multiple_values('value')}, try_divide(sum(n * value), {n_values}), min(value))",
        ),
        keys,
    )
    ranked = running_totals(
        totals.attach(counts).select(*keys, "value", "n", "mean").dropna(),
        keys,
        ["value"],
    )
    m2, m3, m4 = (
        f"(sum(n * pow(value - mean, {power})) / sum(n))" for power in (2, 3, 4)
    )
    distribution_stats = aggregate_by(
        ranked,
        keys,
        std=f"sqrt({m2} * try_divide(sum(n), sum(n) - 1))",
        minimum="min(value)",
        **{
            name: quantile("value", probability)
            for name, probability in quantiles.items()
        },
        maximum="max(value)",
        skewness=f"try_divide({m3}, pow({m2}, 1.5D))",
        kurtosis=f"try_divide({m4}, pow({m2}, 2)) - 3",
    )
    return totals.table.join(distribution_stats, list(keys), "left")


def approximate_profile(
    cells: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, min and max of `value`, and estimate its distinct count and quantiles with fixed-size sketches."""
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())
    stats = aggregate_by(
        cells.filter("value IS NOT NULL"),
        keys,
        n_values="count(*)",
        n_distinct="hll_sketch_estimate(hll_sketch_agg(xxhash64(value + 0D), 13))",
        minimum="min(value)",
        quantiles=f"percentile_approx(value, array({probabilities}), 1000)",
        maximum="max(value)",
    )
    quantile_cols = (
        f"quantiles[{position}] AS {name}" for position, name in enumerate(quantiles)
    )
    return stats.selectExpr(
        *keys, "n_values", "n_distinct", "minimum", *quantile_cols, "maximum"
    )


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Build SQL for a zero-based bin index. The last bin includes `high`, constants map to 0, and nulls stay null."""
    fraction = f"coalesce(try_divide({value} - {low}, {high} - {low}), 0)"
    return f"IF({value} IS NULL, NULL, least(int({fraction} * {n_bins}), {n_bins - 1}))"


def histograms(
    cells: DataFrame, keys: Sequence[str], n_bins: int = 10, weight: str = "1"
) -> DataFrame:
    """Compute an equal-width histogram between each group's min and max, including empty bins.

    The last bin includes the maximum. Each row counts as `weight` observations.
    """
    non_null = cells.filter("value IS NOT NULL")
    ranges = LookupTable(
        aggregate_by(non_null, keys, low="min(value)", high="max(value)"), keys
    )
    bin_expr = equal_width_bin("value", "low", "high", n_bins)
    counts = aggregate_by(
        derive(ranges.attach(non_null), bin=bin_expr),
        [*keys, "bin"],
        n_values=f"sum({weight})",
    )
    bins = derive(ranges.table, bin=f"explode(sequence(0, {n_bins - 1}))")
    return bins.join(counts, [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        f"low + bin * (high - low) / {n_bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {n_bins} AS bin_high",
        "coalesce(n_values, 0) AS n_values",
    )


def compute_correlations(
    observations: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `pearson` and `spearman` per group and column pair, over the `n_pairs` rows where both are non-null.

    A value's rank depends on the paired column, whose nulls determine which rows are included. One table of distinct
    values holds the ranks for all pairings, so the rows are joined once per column instead of twice per pair.
    """
    unpivoted = observations.selectExpr(
        *keys, *columns, f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    count_exprs = {f"n_{name}": f"count({name})" for name in columns}
    counts = aggregate_by(
        unpivoted.filter("value IS NOT NULL"),
        [*keys, "position", "value"],
        **count_exprs,
    )
    ranks = materialise(
        running_totals(counts, [*keys, "position"], ["value"], list(count_exprs))
    )

    def build_rank_lookup(name: str) -> LookupTable:
        """Build a lookup table of the column's average ranks, centred to have zero mean."""
        centred_ranks = (
            f"n_{c}_before + (n_{c} - n_{c}_total) / 2 AS {name}_rank_with_{c}"
            for c in columns
            if c != name
        )
        column_ranks = ranks.filter(f"position = {columns.index(name)}")
        return LookupTable(
            column_ranks.selectExpr(*keys, "value AS _key", *centred_ranks),
            [*keys, "_key"],
        )

    ranked = observations
    for name, lookup in zip(
        columns,
        run_concurrently(
            ranks.sparkSession, *(partial(build_rank_lookup, c) for c in columns)
        ),
    ):
        ranked = lookup.attach(
            derive(ranked, _key=f"coalesce({name}, double('Infinity'))"), "left"
        )

    def build_pair_stats(a: str, b: str) -> str:
        """Build a pair's correlation struct. Adding `0 * other` propagates nulls; ranks detect constants exactly."""
        rank_a = f"{a}_rank_with_{b}"
        rank_b = f"{b}_rank_with_{a}"
        sum_sq_product = (
            f"sum({rank_a} * {rank_a} + 0 * {b}) * sum({rank_b} * {rank_b} + 0 * {a})"
        )
        variance_product = f"var_pop({a} + 0 * {b}) * var_pop({b} + 0 * {a})"
        return f"""struct('{a}' AS var_a, '{b}' AS var_b, count({a}, {b}) AS n_pairs,
            IF({sum_sq_product} > 0, try_divide(covar_pop({a}, {b}), sqrt({variance_product})), NULL) AS pearson,
            try_divide(sum({rank_a} * {rank_b}), sqrt({sum_sq_product})) AS spearman)"""

    pair_structs = ", ".join(
        build_pair_stats(a, b) for a, b in combinations(columns, 2)
    )
    return aggregate_by(ranked, keys, pairs=f"array({pair_structs})").selectExpr(
        *keys, "inline(pairs)"
    )


def compute_run_skill(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation between forecast wind speed and production, per group."""
    valid_df = derive(runs, wspeed=wind_speed()).filter(
        "wspeed IS NOT NULL AND production IS NOT NULL"
    )
    return aggregate_by(
        valid_df,
        keys,
        n_rows="count(*)",
        mean_wspeed="avg(wspeed)",
        pearson=correlation("wspeed", "production"),
    )


def list_variable_pairs(
    group: str, variables: Sequence[str]
) -> list[tuple[str, str, str]]:
    """Return a (group, a, b) key for every pair of variables, with each pair in alphabetical order."""
    return [(group, *pair) for pair in combinations(sorted(variables), 2)]


def fill_missing_keys(
    expected_keys: Sequence[tuple[str, ...]], keys: list[str], df: DataFrame
) -> DataFrame:
    """Return a row for every expected key. Keys missing from `df` get 0 in count columns and null elsewhere."""
    keys_df = explode_variants(
        df.sparkSession.range(1),
        [],
        [dict(zip(keys, map(repr, key))) for key in expected_keys],
    )
    return keys_df.join(df, keys, "left").fillna(
        0, [name for name in df.columns if name.startswith("n_")]
    )
