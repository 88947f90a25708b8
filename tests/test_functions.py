"""Test the SQL expression helpers against known values."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.odd_tables import MALFORMED_TIMES
from windrow.functions.statistics import error_metrics, inverse_yeo_johnson, yeo_johnson
from windrow.functions.times import parse_time, seconds_between
from windrow.functions.values import (
    finite_or_null,
    clip_negative_to_zero,
    parse_id,
    parse_number,
    percentage,
)
from windrow.functions.wind import wind_speed_at_hub_height, wind_direction
from windrow.operators.frames import aggregate_by


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, schema: str, rows: list) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema)
            .selectExpr(expression)
            .collect()
        ]

    return evaluate_expression


def test_wind_direction_uses_meteorological_convention(evaluate):
    wind_vectors = [
        (0.0, 0.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (-1.0, 0.0),
        (0.0, -1.0),
        (-0.0, -1.0),
        (0.0, None),
    ]
    assert evaluate(wind_direction(), "u double, v double", wind_vectors) == [
        0,
        270,
        180,
        90,
        360,
        360,
        None,
    ]


def test_wind_speed_is_extrapolated_to_hub_height(evaluate):
    speeds = evaluate(wind_speed_at_hub_height("10D", "h"), "h int", [10, 50, 100])
    assert speeds == pytest.approx([12.52725, 10, 9.07519], abs=1e-5)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    valid_times = {
        "29/02/2020 23:59": datetime(2020, 2, 29, 23, 59),
        "25/03/2018 02:30": datetime(2018, 3, 25, 2, 30),
    }
    invalid_times = [
        *MALFORMED_TIMES,
        "29/02/2019 00:00",
        "00/01/2019 00:00",
        "01/13/2019 00:00",
        "01/01/0000 00:00",
    ]
    assert evaluate(
        parse_time("text"), "text string", [*valid_times, *invalid_times]
    ) == [*valid_times.values(), *[None] * len(invalid_times)]


def test_elapsed_time_ignores_daylight_saving(evaluate):
    times = [(datetime(2018, 3, 25, 1), datetime(2018, 3, 25, 4, 0, 0, 5))]
    assert evaluate(
        seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", times
    ) == [10800.000005]


def test_non_finite_values_become_null_and_negatives_are_clipped(evaluate):
    values = [-1.5, 2.0, None, float("nan"), float("-inf")]
    assert evaluate(clip_negative_to_zero(finite_or_null("x")), "x double", values) == [
        0,
        2,
        None,
        None,
        None,
    ]


def test_numbers_and_ids_are_parsed_strictly(evaluate):
    texts = [
        "-1.5e2",
        "007",
        "1.",
        ".5",
        "+1",
        " 1",
        "1d",
        "1e999",
        "NaN",
        "1\n",
        "9" * 19,
    ]
    assert evaluate(parse_number("text"), "text string", texts) == [
        -150,
        7,
        *[None] * 8,
        1e19,
    ]
    assert evaluate(parse_id("text"), "text string", texts) == [None, 7, *[None] * 9]


def test_percentage_rounds_half_to_even(evaluate):
    counts = [(1, 800), (3, 800), (1, 3), (2, 3), (1, 4000), (3, 4000), (0, 5), (5, 5)]
    assert evaluate(percentage("a", "b"), "a long, b long", counts) == [
        0.12,
        0.38,
        33.33,
        66.67,
        0.02,
        0.08,
        0,
        100,
    ]


def test_yeo_johnson_is_invertible_within_its_range(evaluate):
    cases = [
        (x, exponent)
        for x in (-3.0, 0.0, 0.2, 14.0)
        for exponent in (-2.0, 0.0, 0.7, 2.0)
    ]
    round_trip_expr = inverse_yeo_johnson(yeo_johnson("x", "e"), "e")
    assert evaluate(round_trip_expr, "x double, e double", cases) == pytest.approx(
        [x for x, _ in cases]
    )
    assert evaluate(
        inverse_yeo_johnson("x", "e"), "x double, e double", [(0.6, -2.0)]
    ) == [None]


def test_metrics_are_null_where_undefined(spark):
    rows = [
        ("usual", 1.0, 1.0),
        ("usual", 2.0, 1.0),
        ("usual", 3.0, 5.0),
        *[("idle", 0.0, 1.0)] * 2,
    ]
    rows += [("cancelling", value, 0.0) for value in (0.1, 0.2, -0.3)]
    predictions_df = spark.createDataFrame(
        rows, "wf string, production double, prediction double"
    )
    scores = {
        row.wf: row
        for row in aggregate_by(predictions_df, ["wf"], **error_metrics()).collect()
    }
    assert scores["usual"][1:] == pytest.approx([(5 / 3) ** 0.5, 1, -1.5, 50])
    assert (scores["idle"].r2, scores["idle"].cape, scores["cancelling"].cape) == (
        None,
        None,
        None,
    )
