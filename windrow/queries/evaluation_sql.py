"""DuckDB SQL equivalents of the queries in `evaluation`."""

from __future__ import annotations

from windrow.queries.inputs_sql import (
    COMPLETE_HOURS,
    FORECASTS,
    HORIZONS,
    TARGETS,
    nullify_non_finite,
    scores,
    parse_time_strict,
)

FORECAST_ACTUAL_PAIRS = f"""{FORECASTS}, {TARGETS},
    pairs AS (SELECT * FROM forecasts JOIN targets USING (id) WHERE prediction + production IS NOT NULL)"""

_SCORED_RUNS = """scored AS (
    SELECT DISTINCT run_id, wf, alg, split_date, feature_set, started_at, k_best, scores.cape AS cape
    FROM model_runs WHERE run_status = 'FINISHED' AND isfinite(scores.cape))"""

_CANDIDATES = f"""candidates AS (
    SELECT search_id, candidate, metric, count(score) AS n_folds, avg(score) AS mean_score,
           stddev_pop(score) AS std_score, arg_min(candidate_params, fold) AS candidate_params,
           IF(count(score) = 6, round(avg(score), 9) * IF(metric = 'r2', -1, 1), NULL) AS badness
    FROM (SELECT DISTINCT search_id, candidate, candidate_params, fold, {nullify_non_finite('rmse', 'mae', 'r2', 'cape')}
          FROM cv_scores)
    UNPIVOT INCLUDE NULLS (score FOR metric IN (rmse, mae, r2, cape)) GROUP BY search_id, candidate, metric)"""

FORECAST_METRICS = f"""
WITH {FORECAST_ACTUAL_PAIRS}
SELECT batch_id, wf, alg, count(*) AS n_rows, {scores('greatest(prediction, 0) - production')} FROM pairs GROUP BY ALL
"""

PREDICTION_ERROR_FIT = f"""
WITH {FORECAST_ACTUAL_PAIRS}
SELECT batch_id, wf, alg, count(*) AS n_rows, avg(prediction - production) AS mean_residual,
       stddev_pop(prediction - production) AS std_residual,
       IF(min(production) < max(production), regr_slope(prediction, production), NULL) AS slope,
       IF(min(production) < max(production), regr_intercept(prediction, production), NULL) AS intercept
FROM pairs GROUP BY ALL
"""

RESIDUAL_DENSITY = f"""
WITH {FORECAST_ACTUAL_PAIRS}, cells AS (
    SELECT wf, alg, floor(2 * prediction)::BIGINT AS prediction_bin,
           floor(2 * (prediction - production))::BIGINT AS residual_bin, count(*) AS n_rows
    FROM pairs GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY wf, alg) AS share FROM cells
"""

ACTUAL_VS_PREDICTED = f"""
WITH {FORECASTS}, {TARGETS}, newest AS (
    SELECT alg, id, IF(prediction < 0, 0, prediction) AS estimate FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY alg, id ORDER BY written_at DESC, batch_id DESC) = 1
), timed AS (SELECT id, wf, {parse_time_strict('time_text')} AS valid_time FROM nwp_train)
SELECT alg, id, wf, valid_time, production AS actual, estimate, estimate - production AS residual
FROM newest JOIN timed USING (id) LEFT JOIN targets USING (id) WHERE valid_time IS NOT NULL
"""

BASELINE_ERROR_BY_HORIZON = f"""
WITH {COMPLETE_HOURS}, {HORIZONS}, means AS (
    SELECT horizon, split_date, wf, count(*) AS n_train, greatest(avg(production), 0) AS forecast
    FROM complete, horizons WHERE valid_time <= split_date GROUP BY ALL)
SELECT horizon, wf, n_train, count(*) AS n_test, forecast, {scores('forecast - production')}
FROM complete JOIN means USING (wf) WHERE valid_time > split_date GROUP BY ALL
"""

BEST_MODEL_PER_FARM = f"""
WITH {_SCORED_RUNS}, winners AS (
    SELECT *, count(*) OVER (PARTITION BY wf, split_date) AS n_runs FROM scored
    QUALIFY row_number() OVER (PARTITION BY wf, split_date ORDER BY cape, run_id) = 1)
SELECT w.wf, w.split_date, n_runs, w.run_id, w.alg, w.feature_set, w.k_best, w.cape,
       r.alg AS rival_alg, r.cape AS rival_cape
FROM winners w LEFT JOIN scored r ON w.wf = r.wf AND w.split_date = r.split_date AND w.alg != r.alg
QUALIFY row_number() OVER (PARTITION BY w.run_id ORDER BY r.cape, r.run_id) = 1
"""

COMPARE_LOGGED_SETUPS = f"""
WITH {_SCORED_RUNS}, newest AS (
    SELECT * FROM scored WHERE k_best IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY split_date, wf, feature_set, alg, k_best ORDER BY started_at DESC, run_id DESC) = 1)
SELECT split_date, feature_set, alg, k_best, count(*) AS n_farms, count(*) FILTER (place = 1) AS n_wins,
       avg(cape) AS mean_cape, median(cape) AS median_cape
FROM (SELECT *, rank() OVER (PARTITION BY split_date, wf ORDER BY cape) AS place FROM newest) GROUP BY ALL
"""

SELECTED_FEATURE_COUNTS = """
WITH picks AS (
    SELECT DISTINCT * FROM (
        SELECT run_id, wf, feature_set, unnest(selected_features) AS feature FROM model_runs
        WHERE run_status = 'FINISHED')
    WHERE feature IS NOT NULL
), totals AS (SELECT feature_set, count(DISTINCT run_id) AS total FROM picks GROUP BY ALL)
SELECT feature_set, feature, count(*) AS n_runs, count(DISTINCT wf) AS n_farms, count(*) / total AS share,
       rank() OVER (PARTITION BY feature_set ORDER BY count(*) DESC)::INT AS rank
FROM picks JOIN totals USING (feature_set) GROUP BY feature_set, feature, total
"""

CV_SCORE_SUMMARY = f"""
WITH {_CANDIDATES}
SELECT search_id, candidate, metric, n_folds, mean_score, std_score,
       IF(n_folds = 6, rank() OVER (PARTITION BY search_id, metric ORDER BY badness NULLS LAST), NULL)::INT AS rank
FROM candidates
"""

CV_BEST_CANDIDATES = f"""
WITH {_CANDIDATES}, winners AS (
    SELECT *, count(*) OVER (PARTITION BY search_id, metric) AS n_candidates FROM candidates WHERE n_folds = 6
    QUALIFY row_number() OVER (PARTITION BY search_id, metric ORDER BY badness, candidate) = 1)
SELECT search_id, metric, n_candidates, candidate, candidate_params, mean_score, std_score,
       bool_or(metric = 'cape') OVER (PARTITION BY search_id, candidate) AS is_refit
FROM winners
"""
