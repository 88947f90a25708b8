"""DuckDB SQL for the queries in `quality`."""

from __future__ import annotations

from windrow.queries.inputs_sql import (
    CELLS,
    HOURS,
    RUNS,
    nullify_non_finite,
    half_even_pct,
    raw_weather_subquery,
)
from windrow.queries.weather_sql import latest_run_select_list
from windrow.sources.forecast_columns import VARIABLES, WEATHER_COLUMNS

MISSING_SHARE_BY_COLUMN = f"""
WITH sources AS (
    SELECT 'train' AS source, * FROM {raw_weather_subquery('nwp_train')} UNION ALL SELECT 'test', * FROM {raw_weather_subquery('nwp_test')})
SELECT source, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       {half_even_pct('n_missing', 'n_rows')} AS missing_pct
FROM sources UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(WEATHER_COLUMNS)}))
GROUP BY source, column_name
"""

MISSING_SHARE_BY_FARM_RUN = f"""
WITH {RUNS}
SELECT wf, nwp, fc_day, run, count(*) AS n_rows,
       {', '.join(half_even_pct(f'(count(*) - count({name}))', 'count(*)') + f' AS {name}_pct' for name in VARIABLES)}
FROM runs GROUP BY ALL
"""

MISSING_CELLS = f"""
WITH {HOURS}
SELECT column_name, id, wf, valid_time
FROM hours UNPIVOT INCLUDE NULLS (value FOR column_name IN (u, v, t, clct, production)) WHERE value IS NULL
"""

FIRST_MISSING_ROWS = f"""
WITH {CELLS},
firsts AS (SELECT wf, column_name, min(id) AS id FROM cells WHERE value IS NULL GROUP BY ALL),
numbered AS (SELECT id, row_number() OVER (PARTITION BY wf ORDER BY id) - 1 AS row_no FROM nwp_train)
SELECT id, wf, row_no, count(*)::INT AS n_columns,
       arg_min(column_name, list_position({list(WEATHER_COLUMNS)}, column_name)) AS first_column
FROM firsts JOIN numbered USING (id) GROUP BY ALL
"""

REPEATED_FARM_TIMES = f"""
WITH {HOURS}
SELECT wf, valid_time, count(*) AS n_rows, count(DISTINCT [u, v, t, clct, production]) AS n_versions,
       min(id) AS first_id, max(id) AS last_id
FROM hours GROUP BY ALL HAVING count(*) > 1
"""

TARGET_MATCH_AUDIT = f"""
SELECT coalesce(wf, '') AS wf,
       CASE WHEN m.id IS NULL THEN 'no_target' WHEN w.id IS NULL THEN 'no_weather'
            WHEN production IS NULL THEN 'missing_value' WHEN production < 0 THEN 'negative' ELSE 'ok' END AS status,
       count(DISTINCT coalesce(w.id, m.id)) AS n_ids, min(coalesce(w.id, m.id)) AS first_id,
       count(m.id) - count(DISTINCT m.id) AS n_copies
FROM nwp_train w FULL JOIN (SELECT id, {nullify_non_finite('production')} FROM metered_output) m ON w.id = m.id GROUP BY 1, 2
"""

FARM_SUMMARY = f"""
WITH {HOURS}
SELECT wf, row_number() OVER (ORDER BY min(id)) AS farm_no, count(*) AS n_rows, min(valid_time) AS first_time,
       max(valid_time) AS last_time, count(production) AS n_production, max(production) AS max_production,
       avg(production) AS mean_production, stddev_samp(production) AS std_production,
       wf IN (SELECT wf FROM farm_settings) AS has_settings
FROM hours GROUP BY wf
"""


def _imputation_subquery(table: str) -> str:
    """Build a subquery that imputes masked values of `table` with each method, one series per farm and column."""
    return f"""(
        WITH numbered AS (
            SELECT wf, column_name, value AS x, epoch_us(valid_time) AS moment,
                   row_number() OVER (PARTITION BY wf, column_name ORDER BY valid_time, id) AS place
            FROM {table}
        ), visible AS (SELECT * FROM numbered WHERE place % 7 != 0 AND place % 10 != 0), estimates AS (
            SELECT h.wf, h.column_name, h.x, b.x AS pad, a.x AS bfill,
                   IF(h.moment - b.moment <= a.moment - h.moment, b.x, a.x) AS "nearest",
                   b.x + (a.x - b.x) * (h.place - b.place) / (a.place - b.place) AS linear,
                   b.x + (a.x - b.x) * coalesce((h.moment - b.moment) / nullif(a.moment - b.moment, 0), 0) AS "time"
            FROM numbered h
            ASOF JOIN visible b ON h.wf = b.wf AND h.column_name = b.column_name AND h.place > b.place
            ASOF JOIN visible a ON h.wf = a.wf AND h.column_name = a.column_name AND h.place < a.place
            WHERE h.place % 7 = 0 OR h.place % 10 = 0)
        SELECT *, 100 * abs(estimate - x) / nullif(x, 0) AS error
        FROM estimates UNPIVOT (estimate FOR method IN (pad, bfill, "nearest", linear, "time")))"""


INTERPOLATION_METHOD_ERRORS = f"""
WITH {HOURS}, temperatures AS (SELECT *, 't' AS column_name, t AS value FROM hours WHERE t > 0)
SELECT wf, method, count(*) AS n_hidden, avg(error) AS mean_error, median(error) AS median_error
FROM {_imputation_subquery('temperatures')} GROUP BY ALL
"""

INTERPOLATION_ERRORS_BY_COLUMN = f"""
WITH newest AS (SELECT id, wf, valid_time, {latest_run_select_list()} FROM {raw_weather_subquery('nwp_train')} WHERE valid_time IS NOT NULL),
known AS (FROM newest UNPIVOT (value FOR column_name IN (COLUMNS('^nwp'))))
SELECT wf, column_name, method, count(*) AS n_hidden, count(*) FILTER (x = 0) AS n_zero, avg(abs(estimate - x)) AS mae,
       avg(error) AS mean_error, median(error) AS median_error
FROM {_imputation_subquery('known')} GROUP BY ALL
"""
