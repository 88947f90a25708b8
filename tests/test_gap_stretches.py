"""Tests for gap filling, which runs in a single pass over each segment of a time series."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from windrow.operators.gaps import fill_gaps
from windrow.runtime import BLOCK_ROWS_KEY

# (hour, input value, expected value after filling gaps from at most one row away)
SERIES = [
    (None, 7.0, 7.0),
    (0, None, 7.0),
    (1, 1.0, 1.0),
    (1, None, 1.0),
    (1, 2.0, 2.0),
    (3, None, 4.0),
    (4, None, None),
    (5, None, 6.0),
    (9, 10.0, 10.0),
    (10, None, 10.0),
    (11, None, None),
]


def filled(spark) -> DataFrame:
    rows = [
        (i, "a", None if hour is None else datetime(2018, 3, 25, hour), x)
        for i, (hour, x, _) in enumerate(SERIES)
    ]
    hourly_df = spark.createDataFrame(
        rows, "id long, wf string, valid_time timestamp_ntz, x double"
    )
    return fill_gaps(hourly_df, ["wf"], ["x"], limit=1)


@pytest.mark.parametrize("block_rows", [4, 100])
def test_forward_fills_across_duplicate_and_null_timestamps(
    spark, configure, block_rows
):
    configure(BLOCK_ROWS_KEY, block_rows)
    actual = [(row.x, row.n_filled) for row in sorted(filled(spark).collect())]
    assert actual == [(expected, int(x != expected)) for _, x, expected in SERIES]


def test_plan_has_no_row_level_window_or_sort_aggregate(spark):
    plan = filled(spark)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"windowspecdefinition\([^)]*row_no", plan)
    assert "SortAggregate" not in plan
