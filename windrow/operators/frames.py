"""DataFrame helpers for building projections and aggregations from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{expression} AS `{name}`")
            for name, expression in aggregates.items()
        )
    )


def explode_variants(
    rows: DataFrame, id_columns: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant, containing `id_columns` and the variant's named expressions."""
    structs = (
        ", ".join(f"{value} AS `{name}`" for name, value in variant.items())
        for variant in variants
    )
    return rows.selectExpr(
        *id_columns,
        "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))",
    )


def over_clause(keys: Sequence[str], *order_by: str) -> str:
    """Build a SQL OVER clause partitioned by `keys` and ordered by `order_by`."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause}{order_clause})"


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per group. Spark limits each partition before the shuffle, so skewed groups are safe."""
    return (
        derive(rows, _place=f"row_number() {over_clause(keys, *order_by)}")
        .filter(f"_place <= {n}")
        .drop("_place")
    )


def max_count(rows: DataFrame, count_column: str) -> int:
    """Return the maximum of a count column, or 0 for an empty DataFrame. Runs in one pass without a shuffle."""
    return max(
        (
            row[0]
            for row in rows.select(count_column).orderBy(F.desc(count_column)).take(1)
        ),
        default=0,
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition by `id` if there are fewer partitions than cores, to parallelise heavy per-row work on small scans."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, "id")
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )
