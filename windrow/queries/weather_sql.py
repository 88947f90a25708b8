"""DuckDB SQL for the queries in `weather`."""

from __future__ import annotations

from collections.abc import Sequence

from windrow.queries.inputs_sql import HOURS, WIND, raw_weather_subquery
from windrow.sources.forecast_columns import WEATHER_COLUMNS

GAP_FILL_COLUMNS = ("nwp2_u", "nwp2_v", "nwp3_u", "nwp3_v", "nwp3_t", "nwp4_clct")

BLEND = """(nwp1_u + nwp2_u + nwp3_u) / 3 AS u, (nwp1_v + nwp2_v + nwp3_v) / 3 AS v, (nwp1_t + nwp3_t) / 2 AS t,
    IF(nwp4_clct < 0, 0, nwp4_clct) AS clct"""


def latest_run_select_list(day_ahead: bool = False) -> str:
    """Build a select list that takes the latest (rightmost) non-null run column per model and variable."""
    run_columns: dict[str, list[str]] = {}
    for name in WEATHER_COLUMNS[:-9] if day_ahead else WEATHER_COLUMNS:
        run_columns.setdefault(f"{name[:4]}_{name[12:]}", []).insert(0, name)
    return ", ".join(
        f"coalesce({', '.join(names)}) AS {alias}"
        for alias, names in run_columns.items()
    )


def interpolation_subquery(
    table: str, partition_by: str, columns: Sequence[str], limit: int
) -> str:
    """Build a subquery that interpolates `columns` of `table` by time, with one window partition per series."""

    def interpolation_expr(name: str) -> str:
        point = f"IF({name} IS NULL, NULL, {{'place': place, 'time': epoch_us(valid_time), 'value': {name}}})"
        before = f"(max({point}) OVER earlier)"
        after = f"(min({point}) OVER later)"
        weight = f"coalesce((epoch_us(valid_time) - {before}.time) / nullif({after}.time - {before}.time, 0), 0)"
        interpolated = f"{before}.value + ({after}.value - {before}.value) * {weight}"
        within_limit = (
            f"place - {before}.place <= {limit} OR {after}.place - place <= {limit}"
        )
        return f"CASE WHEN {within_limit} THEN coalesce({name}, {interpolated}, {before}.value, {after}.value) END AS {name}"

    return f"""(
        SELECT * EXCLUDE (place) REPLACE ({', '.join(map(interpolation_expr, columns))})
        FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY valid_time, id) AS place FROM {table})
        WINDOW earlier AS (PARTITION BY {partition_by} ORDER BY place),
               later AS (PARTITION BY {partition_by} ORDER BY place DESC))"""


NEWEST_RUN_WEATHER = f"SELECT id, wf, {latest_run_select_list()} FROM {raw_weather_subquery('nwp_train')}"

FILL_WEATHER_GAPS = f"""
WITH newest AS (SELECT id, wf, valid_time, {latest_run_select_list()} FROM {raw_weather_subquery('nwp_train')} WHERE valid_time IS NOT NULL)
SELECT * FROM {interpolation_subquery('newest', 'wf', GAP_FILL_COLUMNS, 100)}
"""

FILL_SHORT_GAPS = f"""
WITH {HOURS}, counted AS (SELECT *, list_count([u, v, t, clct]) AS n_known FROM hours)
SELECT id, wf, valid_time, u, v, t, clct, (list_count([u, v, t, clct]) - n_known)::INT AS n_filled
FROM {interpolation_subquery('counted', 'wf', ['u', 'v', 't', 'clct'], 2)}
"""

WIND_VARIABLES_PER_MODEL = f"""
WITH newest AS ({NEWEST_RUN_WEATHER}), models AS (
    SELECT id, wf, '1' AS nwp, nwp1_u AS u, nwp1_v AS v, nwp1_t AS t, 100 AS height FROM newest
    UNION ALL SELECT id, wf, '2', nwp2_u, nwp2_v, NULL, 100 FROM newest
    UNION ALL SELECT id, wf, '3', nwp3_u, nwp3_v, nwp3_t, 100 FROM newest
    UNION ALL SELECT id, wf, '4', nwp4_u, nwp4_v, NULL, 10 FROM newest)
SELECT id, nwp, wf, wspeed AS wvel, wdir, sin(radians(wdir)) AS wdir_sin, cos(radians(wdir)) AS wdir_cos,
       wspeed * pow(50 / height, 0.14) AS wshear, t - 273.15 AS t_celsius
FROM (SELECT *, {WIND} FROM models)
"""
