"""Data quality reports on missing values, duplicate timestamps and unmatched targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.values import percentage, string_array_literal
from windrow.operators.frames import derive, explode_variants, over_clause, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.sources.forecast_columns import (
    VARIABLES,
    group_columns_by_run,
    get_weather_columns,
)


def _count_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    count_exprs = ", ".join(f"count({name})" for name in columns)
    return aggregate_by(
        df, keys, n_rows="count(*)", known=f"array({count_exprs})"
    ).filter("n_rows > 0")


def missing_rates(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows`, `n_missing` and `missing_pct` per group and `column_name`, aggregating before unpivoting."""
    counts_df = _count_non_null(df, keys, columns).selectExpr(
        *keys, "n_rows", "posexplode(known) AS (position, n_known)"
    )
    null_counts_df = counts_df.selectExpr(
        *keys,
        f"{string_array_literal(columns)}[position] AS column_name",
        "n_rows",
        "n_rows - n_known AS n_missing",
    )
    return derive(null_counts_df, missing_pct=percentage("n_missing", "n_rows"))


def missing_rates_by_run(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null percentage `<variable>_pct` per group and forecast run; 100 if the model lacks the variable."""
    columns = get_weather_columns(raw_df.columns)
    run_variants = [
        {
            **run.labels(),
            **{
                v: f"known[{columns.index(names[v])}]" if v in names else "0L"
                for v in VARIABLES
            },
        }
        for run, names in group_columns_by_run(columns).items()
    ]
    counts_df = explode_variants(
        _count_non_null(raw_df, keys, columns), [*keys, "n_rows"], run_variants
    )
    return derive(
        counts_df,
        **{f"{v}_pct": percentage(f"(n_rows - {v})", "n_rows") for v in VARIABLES},
    ).drop(*VARIABLES)


def list_missing_cells(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null cell, with its `column_name` and the source row's `keep_columns`."""
    incomplete_df = df.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    name_exprs = ", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in columns)
    return incomplete_df.selectExpr(
        f"explode(array({name_exprs})) AS column_name", *keep_columns
    ).filter("column_name IS NOT NULL")


def find_first_missing_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows containing each column's first null by `id` within each group, with their `row_no`.

    A group has at most one such row per column. Row numbers come from counting the rows between them, avoiding a sort.
    """
    first_null_exprs = ", ".join(
        f"min(IF({name} IS NULL, id, NULL))" for name in columns
    )
    first_ids_df = aggregate_by(df, keys, first_ids=f"array({first_null_exprs})")
    first_ids_lookup = LookupTable(
        derive(first_ids_df, stops="array_distinct(array_compact(first_ids))"), keys
    )
    first_nulls_df = aggregate_by(
        first_ids_lookup.table.selectExpr(
            *keys, "posexplode(first_ids) AS (position, id)"
        ),
        [*keys, "id"],
        n_columns="int(count(*))",
        first_column=f"{string_array_literal(columns)}[min(position)]",
    )
    prefix_df = first_ids_lookup.attach(df.select(*keys, "id")).filter(
        "id <= array_max(stops)"
    )
    counts_df = aggregate_by(
        derive(prefix_df, id="array_min(filter(stops, stop -> stop >= id))"),
        [*keys, "id"],
        n="count(*)",
    )
    return counts_df.selectExpr(
        *keys, "id", f"sum(n) {over_clause(keys, 'id')} - 1 AS row_no"
    ).join(first_nulls_df, [*keys, "id"])


def find_duplicate_timestamps(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each series' duplicate timestamps, with the number of distinct value combinations in `columns`."""
    timestamp_keys = [*keys, "valid_time"]
    versions_df = aggregate_by(
        df,
        [*timestamp_keys, *columns],
        n_rows="count(*)",
        first_id="min(id)",
        last_id="max(id)",
    )
    totals_df = aggregate_by(
        versions_df,
        timestamp_keys,
        n_rows="sum(n_rows)",
        n_versions="count(*)",
        first_id="min(first_id)",
        last_id="max(last_id)",
    )
    return totals_df.filter("n_rows > 1")


def audit_targets(weather_df: DataFrame, meter_df: DataFrame) -> DataFrame:
    """Reconcile weather and meter rows, counting IDs per farm and status. `wf` is '' for unmatched meter rows."""
    targets_df = aggregate_by(
        meter_df, ["id"], production="max(production)", n_metered="count(*)"
    )
    status_df = derive(
        weather_df.select("id", "wf").join(targets_df, "id", "full"),
        status="""CASE WHEN n_metered IS NULL THEN 'no_target' WHEN wf IS NULL THEN 'no_weather'
                       WHEN production IS NULL THEN 'missing_value' WHEN production < 0 THEN 'negative'
                       ELSE 'ok' END""",
        wf="coalesce(wf, '')",
    )
    return aggregate_by(
        status_df,
        ["wf", "status"],
        n_ids="count(*)",
        first_id="min(id)",
        n_copies="sum(coalesce(n_metered - 1, 0))",
    )
