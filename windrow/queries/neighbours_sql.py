"""DuckDB SQL equivalents of the queries in `neighbours`. They compare all pairs, so they suit small tables only."""

from __future__ import annotations

from windrow.queries.inputs_sql import COMPLETE_HOURS, HISTORY

_FOLDS = f"""{HISTORY}, folds AS (
    SELECT *, IF(row_no < n - (6 - fold) * (n // 7), 'train', 'test') AS role
    FROM (SELECT *, unnest(range(6))::INT AS fold FROM history WHERE n >= 7)
    WHERE row_no < n - (5 - fold) * (n // 7))"""


def _scaled_vector_expr(
    features: str, partition_by: str, fit_condition: str = "true"
) -> str:
    """Build vector `x`, dividing each feature by its partition's standard deviation over `fit_condition` rows."""
    window = f"FILTER ({fit_condition}) OVER (PARTITION BY {partition_by})"
    scaled_exprs = (
        f"{name} / IF(min({name}) {window} < max({name}) {window}, stddev_pop({name}) {window}, 1)"
        for name in features.split()
    )
    return f"[{', '.join(scaled_exprs)}] AS x"


def _holdout_neighbours_ctes(features: str, k: int) -> str:
    return f"""{COMPLETE_HOURS}, scaled AS (SELECT *, {_scaled_vector_expr(features, 'wf', "split = 'train'")} FROM complete),
    neighbours AS (
        SELECT q.id, q.wf, q.production, p.id AS neighbour_id, p.production AS neighbour_production,
               list_distance(q.x, p.x) AS distance,
               row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.x, p.x), p.id)::INT AS rank
        FROM scaled q JOIN scaled p USING (wf) WHERE q.split = 'test' AND p.split = 'train' QUALIFY rank <= {k})"""


EXPANDING_TIME_FOLDS = f"WITH {_FOLDS} SELECT id, fold, wf, row_no, role FROM folds"

BLOCKED_TIME_FOLDS = f"""
WITH {HISTORY}
SELECT id, wf, row_no, (row_no // m)::INT AS fold, IF(row_no % m < 4 * m // 5, 'train', 'test') AS role
FROM (SELECT *, n // 6 AS m FROM history) WHERE row_no < 6 * m
"""

NEAREST_TRAINING_HOURS = f"""
WITH {_holdout_neighbours_ctes('wspeed wdir', 5)}
SELECT id, rank, wf, neighbour_id, distance, neighbour_production FROM neighbours
"""

KNN_FORECAST = f"""
WITH {_holdout_neighbours_ctes('t clct wspeed wdir hour month', 49)}, weighted AS (
    SELECT *, IF(min(distance) OVER (PARTITION BY id) = 0, (distance = 0)::INT, 1 / distance) AS weight FROM neighbours)
SELECT id, wf, production, greatest(sum(weight * neighbour_production) / sum(weight), 0) AS prediction
FROM weighted GROUP BY ALL
"""

KNN_GRID_SCORES = f"""
WITH {_FOLDS}, scaled AS (SELECT *, {_scaled_vector_expr('wspeed wdir', 'wf, fold', "role = 'train'")} FROM folds), pairs AS (
    SELECT wf, fold, metric, q.id, q.production, p.id AS neighbour_id, p.production AS value,
           IF(metric = 'euclidean', list_distance(q.x, p.x), abs(q.x[1] - p.x[1]) + abs(q.x[2] - p.x[2])) AS distance
    FROM scaled q JOIN scaled p USING (wf, fold), (VALUES ('euclidean'), ('manhattan')) AS metrics(metric)
    WHERE q.role = 'test' AND p.role = 'train'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, metric ORDER BY round(distance, 11), neighbour_id) AS rank,
           IF(min(distance) OVER (PARTITION BY id, metric) = 0, (distance = 0)::INT, 1 / distance) AS weight
    FROM pairs QUALIFY rank <= 49
), predicted AS (
    SELECT wf, fold, metric, id, production, n_neighbors::INT AS n_neighbors,
           avg(value) AS uniform, sum(weight * value) / sum(weight) AS distance
    FROM ranked, range(1, 50, 2) AS sizes(n_neighbors) WHERE rank <= n_neighbors GROUP BY ALL
), per_fold AS (
    SELECT wf, n_neighbors, weights, metric, fold, sqrt(avg((prediction - production) ^ 2)) AS rmse,
           avg(abs(prediction - production)) AS mae,
           100 * sum(abs(prediction - production)) / nullif(round(sum(production), 10), 0) AS cape
    FROM predicted UNPIVOT (prediction FOR weights IN (uniform, distance)) GROUP BY ALL)
SELECT wf, n_neighbors, weights, metric, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae, avg(cape) AS mean_cape
FROM per_fold GROUP BY ALL
"""

KNN_VALIDATION_CURVE = f"""
WITH {_FOLDS}, points AS (SELECT id, {_scaled_vector_expr('wspeed wdir', 'wf')} FROM history),
scaled AS (SELECT * FROM folds JOIN points USING (id)), ranked AS (
    SELECT wf, fold, q.id, q.role, q.production, p.production AS value,
           row_number() OVER (PARTITION BY q.id, fold ORDER BY list_distance(q.x, p.x), p.id) AS rank
    FROM scaled q JOIN scaled p USING (wf, fold) WHERE p.role = 'train' QUALIFY rank <= 49
), predicted AS (
    SELECT wf, fold, id, role, n_neighbors::INT AS n_neighbors, avg(value - production) AS miss
    FROM ranked, range(1, 50, 2) AS sizes(n_neighbors) WHERE rank <= n_neighbors GROUP BY ALL
), per_fold AS (SELECT wf, n_neighbors, fold, role, sqrt(avg(miss ^ 2)) AS rmse FROM predicted GROUP BY ALL)
SELECT wf, n_neighbors,
       avg(rmse) FILTER (role = 'train') AS train_rmse, stddev_pop(rmse) FILTER (role = 'train') AS train_std,
       avg(rmse) FILTER (role = 'test') AS test_rmse, stddev_pop(rmse) FILTER (role = 'test') AS test_std
FROM per_fold GROUP BY ALL
"""

LEARNING_CURVE = f"""
WITH {HISTORY}, points AS (
    SELECT wf, id, row_no, n, production, {_scaled_vector_expr('wspeed wdir', 'wf')},
           ntile(10) OVER (PARTITION BY wf ORDER BY row_no) AS own_block
    FROM history WHERE n >= 20
), sets AS (
    SELECT *, block = own_block AS is_test, step * (n - (n + 9) // 10) // 10 AS n_train
    FROM points, range(1, 11) AS blocks(block), range(1, 11) AS steps(step)
    QUALIFY is_test OR row_number() OVER (PARTITION BY wf, block, step, is_test ORDER BY row_no) <= n_train
), predicted AS (
    SELECT wf, block, step, q.n_train, q.id, q.is_test, q.production,
           list_avg(arg_min(p.production, (list_distance(q.x, p.x), p.id), 5)) AS prediction
    FROM sets q JOIN sets p USING (wf, block, step) WHERE NOT p.is_test GROUP BY ALL
), per_block AS (
    SELECT wf, step, n_train, block, is_test, sqrt(avg((prediction - production) ^ 2)) AS rmse
    FROM predicted GROUP BY ALL)
SELECT wf, step::INT AS step, n_train, avg(rmse) FILTER (NOT is_test) AS train_rmse,
       avg(rmse) FILTER (is_test) AS test_rmse, stddev_pop(rmse) FILTER (is_test) AS test_std
FROM per_block GROUP BY ALL
"""
