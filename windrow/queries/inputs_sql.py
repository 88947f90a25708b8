"""Common table expressions shared by the DuckDB queries."""

from __future__ import annotations

from windrow.sources.forecast_columns import WEATHER_COLUMNS

SPLIT_DATE = "TIMESTAMP '2018-12-14 23:00:00'"


def nullify_non_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def parse_time_strict(column: str) -> str:
    """Build an expression that parses `column` as a timestamp, or yields null if it does not round-trip exactly."""
    parsed = f"try_strptime({column}, '%d/%m/%Y %H:%M')"
    return (
        f"CASE WHEN strftime({parsed}, '%d/%m/%Y %H:%M') = {column} THEN {parsed} END"
    )


def half_even_pct(numerator: str, denominator: str) -> str:
    """Build a percentage rounded half to even at two decimals. Ties are safe because .5 is exact as a double."""
    return f"round_even((10000 * {numerator})::DOUBLE / {denominator}, 0) / 100"


def raw_weather_subquery(table: str) -> str:
    """Build a raw weather subquery that parses `valid_time` and nulls malformed times and non-finite values."""
    return f"(SELECT id, wf, {parse_time_strict('time_text')} AS valid_time, {nullify_non_finite(*WEATHER_COLUMNS)} FROM {table})"


def scores(error_expr: str) -> str:
    """Build the RMSE, MAE, R2 and CAPE aggregates for `error_expr`, with `production` as the actual value."""
    return f"""sqrt(avg(({error_expr}) ^ 2)) AS rmse, avg(abs({error_expr})) AS mae,
        CASE WHEN min(production) < max(production) THEN 1 - avg(({error_expr}) ^ 2) / var_pop(production) END AS r2,
        100 * sum(abs({error_expr})) / nullif(round(sum(production), 10), 0) AS cape"""


TARGETS = f"targets AS (SELECT DISTINCT id, {nullify_non_finite('production')} FROM metered_output)"

FORECASTS = f"""forecasts AS (
    SELECT DISTINCT batch_id, wf, alg, id, written_at, {nullify_non_finite('prediction')} FROM stored_forecasts)"""

HORIZONS = f"""horizons(horizon, split_date) AS (VALUES
    ('day', TIMESTAMP '2019-01-14 23:00:00'), ('week', TIMESTAMP '2019-01-08 23:00:00'), ('month', {SPLIT_DATE}))"""

WIND = """sqrt(u * u + v * v) AS wspeed,
    CASE WHEN u = 0 AND v = 0 THEN 0
         ELSE 90 - degrees(atan2(-v, -u)) + IF(degrees(atan2(-v, -u)) >= 90, 360, 0) END AS wdir"""

CALENDAR = "hour(valid_time)::INT AS hour, month(valid_time)::INT AS month"

HOURS = f"""hours AS (
    SELECT *, {WIND}, {CALENDAR}, IF(valid_time <= {SPLIT_DATE}, 'train', 'test') AS split
    FROM (SELECT id, wf, valid_time, {nullify_non_finite('u', 'v', 't', 'clct', 'production')} FROM farm_hours))"""

COMPLETE_HOURS = f"{HOURS}, complete AS (SELECT * FROM hours WHERE u + v + t + clct + production IS NOT NULL)"

HISTORY = f"""{COMPLETE_HOURS}, history AS (
    SELECT *, row_number() OVER (PARTITION BY wf ORDER BY valid_time, id) - 1 AS row_no,
           count(*) OVER (PARTITION BY wf) AS n
    FROM complete WHERE split = 'train')"""

CELLS = f"""cells AS (
    SELECT *, substr(column_name, 4, 1) AS nwp, substr(column_name, 6, 3) AS run, substr(column_name, 13) AS variable,
           replace('D-' || substr(column_name, 11, 1), '-0', '') AS fc_day
    FROM {raw_weather_subquery('nwp_train')} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(WEATHER_COLUMNS)})))"""

RUNS = f"""{CELLS}, {TARGETS}, runs AS (
    SELECT id, wf, nwp, fc_day, run, valid_time,
           max(value) FILTER (variable = 'u') AS u, max(value) FILTER (variable = 'v') AS v,
           max(value) FILTER (variable = 't') AS t, max(value) FILTER (variable = 'clct') AS clct, production
    FROM cells LEFT JOIN targets USING (id) GROUP BY ALL)"""
