"""DuckDB SQL equivalents of the queries in `power_curves`."""

from __future__ import annotations

from windrow.queries.inputs_sql import HOURS


def power_curve(train_table: str, input_table: str) -> str:
    """Build the CTEs `bins`, fitted on `train_table`, and `flagged`, which adds outlier flags to `input_table`."""
    return f"""farms AS (
        SELECT * FROM farm_settings
        LEFT JOIN (SELECT wf, max(production) AS peak, stddev_samp(production) AS spread FROM {train_table} GROUP BY wf)
        USING (wf)
    ), edges AS (
        SELECT wf, bin, 0.025::DOUBLE + bin * sparse_bin_width AS bin_low,
               least(0.025::DOUBLE + (bin + 1) * sparse_bin_width, 0.99::DOUBLE * peak) AS bin_high
        FROM (SELECT *, unnest(range(ceil(peak / sparse_bin_width)::BIGINT + 1)) AS bin FROM farms)
    ), bins AS (
        SELECT e.*, count(*) AS n_rows, median(wspeed) AS median_wspeed, stddev_samp(wspeed) AS std_wspeed
        FROM {train_table} h JOIN edges e ON h.wf = e.wf AND production > bin_low AND production <= bin_high
        WHERE wspeed IS NOT NULL GROUP BY ALL
    ), flagged AS (
        SELECT h.*, f.wf IS NOT NULL AS configured,
               abs(wspeed - median_wspeed) AS deviation, spread * IF(threshold_type = 'std', std_wspeed, 1) AS unit,
               coalesce(production BETWEEN top_frac_max * peak AND peak AND (wspeed < 12.5 OR wspeed > 2000), false)
                   AS is_top,
               coalesce(wspeed BETWEEN bottom_max AND 40 AND (production < 0.025 OR production > 2000), false)
                   AS is_bottom,
               coalesce(deviation > frac_std * unit, false) AS is_sparse
        FROM {input_table} h LEFT JOIN farms f ON h.wf = f.wf
        LEFT JOIN bins b ON h.wf = b.wf AND production > bin_low AND production <= bin_high)"""


_ARCHIVE = f"{HOURS}, {power_curve('hours', 'hours')}"

FLAGGED_POWER_CURVE = f"WITH {_ARCHIVE} SELECT id, wf, wspeed, production, is_top, is_bottom, is_sparse FROM flagged"

POWER_CURVE_BINS = f"""
WITH {_ARCHIVE}
SELECT wf, bin, n_rows, bin_low, bin_high, median_wspeed, std_wspeed,
       frac_std * spread * IF(threshold_type = 'std', std_wspeed, 1) AS radius
FROM bins JOIN farms USING (wf)
"""

REMOVE_OUTLIERS_BY_SPEED = f"""
WITH {_ARCHIVE}
SELECT id, wf, wspeed, production, is_top OR is_bottom OR is_sparse AS flagged FROM flagged
QUALIFY bool_or(NOT (is_top OR is_bottom OR is_sparse)) OVER (PARTITION BY wf, wspeed)
"""

OUTLIER_THRESHOLD_SWEEP = f"""
WITH {_ARCHIVE}, swept AS (
    SELECT *, coalesce(deviation > frac_std_pct / 100 * unit, false) AS far, is_top OR is_bottom OR far AS lost
    FROM (SELECT *, unnest([80, 90, 95, 100]) AS frac_std_pct FROM flagged WHERE configured))
SELECT wf, frac_std_pct, count(*) AS n_rows, count(*) FILTER (is_top) AS n_top, count(*) FILTER (is_bottom) AS n_bottom,
       count(*) FILTER (far) AS n_sparse, count(*) FILTER (lost) AS n_flagged,
       coalesce(sum(production) FILTER (lost), 0) AS flagged_production
FROM swept GROUP BY ALL
"""
