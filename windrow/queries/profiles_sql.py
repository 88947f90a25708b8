"""DuckDB SQL for the queries in `profiles`."""

from __future__ import annotations

from windrow.queries.inputs_sql import CELLS, RUNS, TARGETS


def _correlation_expr(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


WEATHER_MODEL_PROFILE = f"""
WITH {CELLS}, centred AS (SELECT *, value - avg(value) OVER (PARTITION BY nwp, variable) AS d FROM cells)
SELECT nwp, variable, count(value) AS n_values, count(*) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, count(*) FILTER (value = 0) AS n_zeros, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS minimum, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS maximum,
       CASE WHEN min(value) < max(value) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN min(value) < max(value) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS kurtosis
FROM centred GROUP BY nwp, variable
"""

WEATHER_MODEL_HISTOGRAMS = f"""
WITH {CELLS},
pools AS (SELECT nwp, variable, min(value) AS lo, max(value) AS hi FROM cells WHERE value IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT nwp, variable, value,
           CASE WHEN lo = hi THEN 0 WHEN value = hi THEN 9 ELSE floor((value - lo) / (hi - lo) * 10) END::INT AS bin
    FROM cells JOIN pools USING (nwp, variable))
SELECT nwp, variable, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
       count(value) AS n_values
FROM (SELECT *, unnest(range(10))::INT AS bin FROM pools) LEFT JOIN placed USING (nwp, variable, bin) GROUP BY ALL
"""

WEATHER_MODEL_CORRELATIONS = f"""
WITH {CELLS}, {TARGETS}, observed AS (
    SELECT id, nwp, fc_day, run, variable, value FROM cells
    UNION SELECT id, nwp, fc_day, run, 'production', production FROM cells LEFT JOIN targets USING (id)
), pairs AS (
    SELECT nwp, l.variable AS var_a, r.variable AS var_b,
           IF(r.value IS NULL, NULL, l.value) AS a, IF(l.value IS NULL, NULL, r.value) AS b
    FROM observed l JOIN observed r USING (id, nwp, fc_day, run) WHERE l.variable < r.variable
), ranked AS (
    SELECT *, IF(a IS NULL, NULL, (rank() OVER by_a + count(*) OVER by_a) / 2) AS rank_a,
              IF(b IS NULL, NULL, (rank() OVER by_b + count(*) OVER by_b) / 2) AS rank_b
    FROM pairs
    WINDOW by_a AS (PARTITION BY nwp, var_a, var_b ORDER BY a), by_b AS (PARTITION BY nwp, var_a, var_b ORDER BY b))
SELECT nwp, var_a, var_b, count(a) AS n_pairs, {_correlation_expr('a', 'b')} AS pearson,
       {_correlation_expr('rank_a', 'rank_b')} AS spearman
FROM ranked GROUP BY ALL
"""

FORECAST_RUN_SKILL = f"""
WITH {RUNS}
SELECT wf, nwp, fc_day, run, count(*) AS n_rows, avg(wspeed) AS mean_wspeed,
       {_correlation_expr('wspeed', 'production')} AS pearson
FROM (SELECT *, sqrt(u * u + v * v) AS wspeed FROM runs) WHERE wspeed + production IS NOT NULL GROUP BY ALL
"""

WEATHER_MODEL_FREQUENT_VALUES = f"""
WITH {RUNS}, counts AS (
    SELECT nwp, variable, value + 0 AS value, count(*) AS n
    FROM runs UNPIVOT (value FOR variable IN (u, v, t, clct, production)) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY nwp, variable ORDER BY n DESC, value) AS frequent,
              row_number() OVER (PARTITION BY nwp, variable ORDER BY value) AS lowest,
              row_number() OVER (PARTITION BY nwp, variable ORDER BY value DESC) AS highest
    FROM counts JOIN (SELECT nwp, count(*) AS n_rows FROM runs GROUP BY nwp) USING (nwp))
SELECT nwp, variable, kind, place::INT AS place, value AS observed_value, n AS n_values, 100 * n / n_rows AS share_pct
FROM ranked UNPIVOT (place FOR kind IN (frequent, lowest, highest)) WHERE place <= IF(kind = 'frequent', 10, 5)
"""
