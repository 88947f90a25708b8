"""DuckDB SQL for the queries in `upkeep`."""

from __future__ import annotations

RUN_ENTRIES = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM model_runs), params AS (
    SELECT run_id, wf, alg, unnest(params, recursive := true), generate_subscripts(params, 1) AS place FROM runs)
SELECT run_id, wf, alg, 'tag' AS kind, 'run_status' AS name, run_status AS text_value, NULL::DOUBLE AS number_value
FROM runs
UNION ALL
SELECT run_id, wf, alg, 'param', param, setting, NULL FROM params WHERE param IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY run_id, param)
UNION ALL
SELECT run_id, wf, alg, 'metric', metric, NULL, score
FROM (SELECT run_id, wf, alg, scores.* FROM runs) UNPIVOT (score FOR metric IN (rmse, mae, r2, cape))
WHERE isfinite(score)
"""

COMPACT_RUN_LOG = f"""
WITH readings(reading, until) AS (VALUES ('first', '2019-02-11'), ('stopped', '2019-03-04'), ('final', 'infinity'))
SELECT reading, entries.*
FROM ({RUN_ENTRIES}) entries JOIN (SELECT DISTINCT run_id, started_at FROM model_runs) USING (run_id)
JOIN readings ON started_at < until::TIMESTAMP
"""
