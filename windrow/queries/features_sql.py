"""DuckDB SQL equivalents of the queries in `features`."""

from __future__ import annotations

from windrow.queries.inputs_sql import HISTORY, HOURS

CYCLIC_INTERACTION_FEATURES = f"""
WITH {HOURS}
SELECT id, wf, t, clct, wspeed,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(radians(wdir)) AS wdir_sin, cos(radians(wdir)) AS wdir_cos,
       wspeed * t AS wspeed_t, wspeed * wdir_sin AS wspeed_wdirsin, wspeed * wdir_cos AS wspeed_wdircos,
       wspeed_wdirsin * t AS wspeed_wdirsin_t, wspeed_wdircos * t AS wspeed_wdircos_t
FROM hours
"""

INVERSE_TEMPERATURE_FEATURES = f"""
WITH {HOURS}
SELECT id, wf, clct, wspeed, wdir, hour, month, 1 / nullif(t, 0) AS inv_t, wspeed * wdir AS wspeed_wdir,
       wspeed * t AS wspeed_t, wspeed * wdir * t AS wspeed_wdir_t, wspeed * inv_t AS wspeed_invt,
       wspeed * wdir * inv_t AS wspeed_wdir_invt
FROM hours
"""

PAIRWISE_INTERACTIONS = f"""
WITH {HOURS}
SELECT id, wf, wspeed * wdir AS wspeed_wdir, wspeed * t AS wspeed_t, wspeed * clct AS wspeed_clct,
       wdir * t AS wdir_t, wdir * clct AS wdir_clct, t * clct AS t_clct
FROM hours
"""

STANDARDISE_TARGET = f"""
WITH {HOURS}, metered AS (SELECT * FROM hours WHERE production IS NOT NULL), fitted AS (
    SELECT wf, avg(production) AS centre, IF(min(production) < max(production), stddev_pop(production), 1) AS spread
    FROM metered WHERE split = 'train' GROUP BY wf)
SELECT id, wf, split, centre, spread, (production - centre) / spread AS scaled, production AS restored
FROM metered JOIN fitted USING (wf)
"""

SELECT_BEST_FEATURES = f"""
WITH {HISTORY}, binned AS (
    SELECT wf, feature, n,
           10 * (rank() OVER (PARTITION BY wf, feature ORDER BY round(value, 9)) - 1) // n AS a,
           10 * (rank() OVER (PARTITION BY wf, feature ORDER BY round(production, 9)) - 1) // n AS b
    FROM (SELECT * REPLACE (hour::DOUBLE AS hour, month::DOUBLE AS month) FROM history)
    UNPIVOT (value FOR feature IN (t, clct, hour, month, wspeed, wdir))
), pointwise AS (
    SELECT wf, feature, ln(n * count(*) OVER (PARTITION BY wf, feature, a, b)
        / count(*) OVER (PARTITION BY wf, feature, a) / count(*) OVER (PARTITION BY wf, feature, b)) AS information
    FROM binned
), scored AS (SELECT wf, feature, avg(information) AS score FROM pointwise GROUP BY ALL)
SELECT *, rank <= 2 AS selected
FROM (SELECT *, row_number() OVER (PARTITION BY wf ORDER BY round(score, 9) DESC, feature)::INT AS rank FROM scored)
"""
