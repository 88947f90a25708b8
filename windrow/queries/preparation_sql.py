"""DuckDB SQL for the queries in `preparation`."""

from __future__ import annotations

from windrow.queries.inputs_sql import (
    CALENDAR,
    HORIZONS,
    HOURS,
    RUNS,
    SPLIT_DATE,
    TARGETS,
    WIND,
    raw_weather_subquery,
)
from windrow.queries.power_curves_sql import power_curve
from windrow.queries.weather_sql import (
    BLEND,
    GAP_FILL_COLUMNS,
    interpolation_subquery,
    latest_run_select_list,
)

_METERED = f"metered AS (SELECT * FROM {raw_weather_subquery('nwp_train')} JOIN targets USING (id) WHERE valid_time IS NOT NULL)"


def _prepared_ctes(train_source: str, test_source: str) -> str:
    """Build the CTEs that derive `prepared` from the given raw train and test weather sources."""
    return f"""{TARGETS}, {_METERED}, newest AS (
        SELECT id, wf, 'train' AS split, valid_time, production, {latest_run_select_list()} FROM {train_source}
        UNION ALL SELECT id, wf, 'test', valid_time, production, {latest_run_select_list(day_ahead=True)} FROM {test_source}
    ), blended AS (
        SELECT *, {WIND}
        FROM (SELECT id, wf, split, valid_time, {BLEND}, production
              FROM {interpolation_subquery('newest', 'wf, split', GAP_FILL_COLUMNS, 100)})
    ), train AS (SELECT * FROM blended WHERE split = 'train'), {power_curve('train', 'blended')},
    prepared AS (SELECT * FROM flagged WHERE split = 'test' OR NOT (is_top OR is_bottom OR is_sparse))"""


def _prepared_ctes_for_split(split_date: str) -> str:
    return _prepared_ctes(
        f"metered WHERE valid_time <= {split_date}",
        f"metered WHERE valid_time > {split_date}",
    )


_FUTURE = f"(SELECT *, NULL::DOUBLE AS production FROM {raw_weather_subquery('nwp_test')} WHERE valid_time IS NOT NULL)"

EDA_LONG_EXPORT = f"WITH {RUNS} SELECT * FROM runs WHERE valid_time IS NOT NULL"

PREPARE_PRIMARY_DATA = f"""
WITH {_prepared_ctes_for_split(SPLIT_DATE)} SELECT id, wf, split, valid_time, u, v, t, clct, production FROM prepared
"""

RERUN_ONE_FARM = f"""
WITH {_prepared_ctes_for_split(f"IF(wf = 'WF1', TIMESTAMP '2019-01-08 23:00:00', {SPLIT_DATE})")}
SELECT wf, split, count(*) AS n_rows, min(valid_time) AS first_time, max(valid_time) AS last_time,
       sum(production) AS production_sum
FROM prepared GROUP BY ALL
"""

PREPARE_SUBMISSION_DATA = f"""
WITH {_prepared_ctes('metered', _FUTURE)} SELECT split, id, wf, valid_time, u, v, t, clct, production FROM prepared
"""

BUILD_FEATURES = f"WITH {HOURS} SELECT id, wf, split, t, clct, wspeed, wdir, hour, month, production FROM hours"

BUILD_SUBMISSION_FEATURES = f"""
WITH {_prepared_ctes('metered', _FUTURE)} SELECT split, id, wf, t, clct, wspeed, wdir, {CALENDAR}, production FROM prepared
"""

INPUTS_OUTSIDE_TRAINING_RANGE = f"""
WITH {_prepared_ctes('metered', _FUTURE)}, usable AS (
    SELECT split, id, wf, t, clct, wspeed, IF(abs(u) > 1e-9, wdir, NULL) AS wdir,
           hour(valid_time)::DOUBLE AS hour, month(valid_time)::DOUBLE AS month
    FROM prepared SEMI JOIN farm_settings USING (wf)
    WHERE t + clct + wspeed IS NOT NULL AND (split = 'test' OR production IS NOT NULL)
    QUALIFY count(*) FILTER (split = 'train') OVER (PARTITION BY wf) >= 7
), inputs AS (FROM usable UNPIVOT (feature_value FOR feature IN (t, clct, wspeed, wdir, hour, month))), ranges AS (
    SELECT wf, feature, min(feature_value) AS train_min, max(feature_value) AS train_max
    FROM inputs WHERE split = 'train' GROUP BY ALL)
SELECT id, feature, wf, feature_value, train_min, train_max, IF(feature_value < train_min, 'below', 'above') AS side
FROM inputs JOIN ranges USING (wf, feature) WHERE greatest(train_min - feature_value, feature_value - train_max) > 1e-6
"""

SPLIT_TARGETS_BY_HORIZON = f"""
WITH {TARGETS}, {_METERED}, {HORIZONS}
SELECT id, horizon, IF(valid_time <= split_date, 'train', 'test') AS split, production FROM metered, horizons
"""
