"""Test that summary statistics, histograms and notable values can all be computed from pre-aggregated value counts."""

from __future__ import annotations

import pytest

from windrow.operators.frames import derive, aggregate_by
from windrow.operators.frequent_values import notable_values
from windrow.operators.profiling import histograms, profile


@pytest.mark.parametrize("describe", [profile, histograms, notable_values])
def test_weighted_value_counts_give_same_result_as_raw_rows(spark, describe):
    value_expr = "CASE WHEN id % 3 = 0 OR id % 11 = 0 THEN NULL WHEN id % 3 = 1 THEN 2D ELSE round(sin(id), 1) END"
    values_df = derive(spark.range(900), g="id % 3", value=value_expr)
    counts_df = aggregate_by(values_df, ["g", "value"], n="count(*)")
    expected = [
        pytest.approx(tuple(row))
        for row in sorted(describe(values_df, ["g"]).collect())
    ]
    assert [
        tuple(row) for row in sorted(describe(counts_df, ["g"], weight="n").collect())
    ] == expected
