"""Row numbers, running totals and exact quantiles within groups of any size.

A window partitioned by farm sorts the whole farm in one task. These operators instead range-partition the data into
evenly sized, sorted partitions. Only one summary row per group and partition goes through a per-group window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from windrow.operators.frames import derive, over_clause, aggregate_by
from windrow.operators.lookup import attach
from windrow.runtime import materialise, estimate_task_count


def _range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `columns`. Materialised eagerly, as range bounds are resampled on every execution."""
    sorted_df = df.repartitionByRange(
        estimate_task_count(df), *columns
    ).sortWithinPartitions(*columns)
    return materialise(
        derive(
            sorted_df,
            _slice="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("valid_time", "id")
) -> DataFrame:
    """Add a zero-based `row_no` and the group size `n_rows`. The sort key `order_by` must be unique within a group."""
    partitioned = _range_partition(df, [*keys, *order_by])
    partition_keys = [*keys, "_slice"]
    offsets = aggregate_by(
        partitioned, partition_keys, size="count(*)", start="min(_position)"
    ).selectExpr(
        *partition_keys,
        f"sum(size) {over_clause(keys, '_slice')} - size - start AS _shift",
        f"sum(size) {over_clause(keys)} AS n_rows",
    )
    numbered = derive(
        attach(partitioned, offsets, partition_keys), row_no="_position + _shift"
    )
    return numbered.drop("_slice", "_position", "_shift")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """For each weight column `w`, add its sum over the group's preceding rows (`w_before`) and all rows (`w_total`).

    `order_by` must be unique within a group, as it is in a table of value counts.
    """
    partitioned = _range_partition(df, [*keys, *order_by])
    partition_keys = [*keys, "_slice"]
    offsets = aggregate_by(
        partitioned, partition_keys, **{w: f"sum({w})" for w in weights}
    ).selectExpr(
        *partition_keys,
        *(
            f"sum({w}) {over_clause(keys, '_slice')} - {w} AS {w}_before"
            for w in weights
        ),
        *(f"sum({w}) {over_clause(keys)} AS {w}_total" for w in weights),
    )
    prefix_sums = {
        f"{w}_before": f"{w}_before + sum({w}) {over_clause(partition_keys, '_position')} - {w}"
        for w in weights
    }
    return derive(partitioned.join(offsets, partition_keys), **prefix_sums).drop(
        "_slice", "_position"
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct non-null value per group (`n`), along with smaller values (`n_before`) and `n_total`."""
    counts = aggregate_by(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], n="count(*)"
    )
    return running_totals(counts, keys, [value_col])


def quantile(value_col: str, probability: float) -> str:
    """Build a SQL aggregate for the exact, linearly interpolated quantile of a `value_distribution`."""
    position = f"({probability}D * (n_total - 1))"
    lower = f"max(IF(n_before <= floor({position}), {value_col}, NULL))"
    upper = f"max(IF(n_before <= ceil({position}), {value_col}, NULL))"
    fraction = f"max({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of `value_col` per group. Unlike `percentile`, no task holds a whole group."""
    aggregates = {
        name: quantile(value_col, probability)
        for name, probability in quantiles.items()
    }
    return aggregate_by(value_distribution(df, keys, value_col), keys, **aggregates)


def count_std_median(
    df: DataFrame, keys: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Like `count_mean_median`, with the sample stddev `std_<value_col>` instead of the mean. Also scans `df` once."""
    counts = aggregate_by(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, value_col], n="count(*)"
    )
    totals = running_totals(
        derive(counts, mass=f"n * {value_col}"), keys, [value_col], ["n", "mass"]
    )
    sum_of_squares = (
        f"IF(count(*) > 1, sum(n * pow({value_col} - mass_total / n_total, 2)), 0D)"
    )
    aggregates = {
        count: "sum(n)",
        f"std_{value_col}": f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        f"median_{value_col}": quantile(value_col, 0.5),
    }
    return aggregate_by(totals, keys, **aggregates)


def count_mean_median(
    df: DataFrame, keys: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Compute each group's non-null count (named by `count`), `mean_<value_col>` and exact `median_<value_col>`."""
    aggregates = {
        count: "sum(n)",
        f"mean_{value_col}": f"sum(n * {value_col}) / sum(n)",
        f"median_{value_col}": quantile(value_col, 0.5),
    }
    return aggregate_by(value_distribution(df, keys, value_col), keys, **aggregates)
