"""Unit tests for the operators, using synthetic data that includes heavily skewed keys."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import to_pandas
from tests.compare import assert_same_rows
from windrow.operators import cells
from windrow.operators.features import FeatureSet
from windrow.operators.frames import derive
from windrow.operators.gaps import fill_gaps
from windrow.operators.imputation import impute_with_splines
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.neighbours import list_neighbours
from windrow.operators.ordering import count_std_median, exact_quantiles, number_rows
from windrow.operators.outliers import compute_farm_thresholds, with_production_bin
from windrow.operators.point_search import find_nearest_points, round_distances
from windrow.operators.profiling import compute_correlations
from windrow.operators.splits import (
    with_blocked_folds,
    with_expanding_folds,
    with_holdout_split,
)
from windrow.operators.weather import unpivot_runs
from windrow.runtime import (
    BLOCK_ROWS_KEY,
    BROADCAST_BYTES_KEY,
    materialise,
    scratch_scope,
    write_scratch,
)
from windrow.sources import files
from windrow.sources.tables import SCHEMAS, read_table

START = datetime(2018, 10, 1)


def test_row_numbers_are_consecutive_with_skewed_farm_and_time(spark):
    df = derive(
        spark.range(3000),
        wf="IF(id % 3 = 0, id % 50, 0)",
        valid_time="IF(id % 2 = 0, 0, -id)",
    )
    numbered_df = to_pandas(number_rows(df, ["wf"])).sort_values(
        ["wf", "valid_time", "id"]
    )
    assert (numbered_df.row_no == numbered_df.groupby("wf").cumcount()).all()
    assert (numbered_df.n_rows == numbered_df.groupby("wf").id.transform("size")).all()


def test_quantiles_are_exact(spark):
    df = derive(
        spark.range(999),
        g="int(sqrt(id)) % 4",
        x="IF(id % 3 = 0, 7D, nullif(hash(id) % 100 / 4D, 1D))",
    )
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    actual = (
        to_pandas(exact_quantiles(df, ["g"], "x", quantiles))
        .set_index("g")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual,
        to_pandas(df).groupby("g").x.quantile(list(quantiles.values())).unstack(),
    )


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    df = spark.range(6000).selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS k")
    lookup_df = spark.range(400).selectExpr("id AS k", "id * 2 AS value")
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = attach(df, lookup_df, ["k"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    assert (
        to_pandas(derive(joined_df, task="spark_partition_id()"))
        .query("k == 0")
        .task.nunique()
        > 2
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_spreads_null_keys_and_duplicate_rows_across_partitions(
    spark, configure, hot_key
):
    df = spark.range(0, 6000, 1, 12).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k", "id % 2 = 0 AS is_hot"
    )
    lookup_df = spark.range(3000).selectExpr("int(id) AS k", "-id AS value")
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = attach(df, lookup_df, ["k"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    assert (
        to_pandas(derive(joined_df, task="spark_partition_id()"))
        .query("is_hot")
        .task.nunique()
        > 2
    )


def test_large_lookup_with_small_compressed_size_is_not_broadcast(spark):
    lookup_df = spark.range(30_000).selectExpr(
        "xxhash64(id) AS k", "sequence(0, 199) AS positions"
    )
    assert files.get_size_in_bytes(spark, write_scratch(lookup_df)) < 2 << 20
    assert (
        not LookupTable(lookup_df, ["k"]).is_small
        and LookupTable(lookup_df.limit(3000), ["k"]).is_small
    )


def test_most_unmatched_rows_bypass_large_lookup_join(spark, configure):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "nullif(id, 5) AS k", "string(id) AS payload"
    )
    lookup_df = spark.range(0, 40_000, 20).selectExpr("int(id) AS k", "-id AS value")
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = LookupTable(lookup_df, ["k"]).annotate(df)
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    partition_ids = to_pandas(derive(joined_df, task="spark_partition_id()")).task
    assert 18_500 < (partition_ids == partition_ids.max()).sum() <= 19_000


def test_growing_lookup_is_not_broadcast_and_prefilter_has_no_false_negatives(spark):
    df = spark.range(20_000).toDF("k")
    lookup_df = spark.range(0, 40_000, 20).selectExpr("id AS k", "-id AS value")
    lookup = LookupTable(lookup_df, ["k"], grows=True)
    assert not lookup.is_small
    assert_same_rows(lookup.annotate(df, "inner"), df.join(lookup_df, "k"))
    candidate_keys = set(to_pandas(lookup.screen(df)).k)
    assert candidate_keys >= set(range(0, 20_000, 20)) and len(candidate_keys) < 1500


def test_std_from_value_counts_is_numerically_stable(spark):
    groups = {
        "far": [1e9 + i % 7 / 8 for i in range(50)],
        "constant": [0.1] * 3,
        "single": [4.0],
    }
    df = spark.createDataFrame(
        [(g, x) for g, xs in groups.items() for x in [*xs, None]], "g string, x double"
    )
    actual = {
        g: values for g, *values in count_std_median(df, ["g"], "x", "n_rows").collect()
    }
    assert actual["far"] == [
        50,
        pytest.approx(np.std(groups["far"], ddof=1), rel=1e-9),
        np.median(groups["far"]),
    ]
    assert (actual["constant"], actual["single"]) == ([3, 0.0, 0.1], [1, None, 4.0])


@pytest.mark.parametrize("limit", [2, 100])
def test_fill_gaps_matches_pandas_interpolation(spark, configure, limit):
    rng = np.random.default_rng(limit)
    times = pd.DatetimeIndex(
        START + pd.to_timedelta(rng.integers(1, 200, 700).cumsum(), unit="min")
    )
    series = pd.Series(rng.normal(size=700), times).mask(rng.random(700) < 0.6)
    series.iloc[[*range(5), *range(200, 450), *range(696, 700)]] = np.nan
    rows = [
        (i, "a", time.to_pydatetime(), None if np.isnan(x) else x)
        for i, (time, x) in enumerate(series.items())
    ]
    rows.append((900, "b", START, None))
    configure(BLOCK_ROWS_KEY, 10)
    df = spark.createDataFrame(
        rows, "id long, wf string, valid_time timestamp_ntz, x double"
    )
    filled_df = to_pandas(fill_gaps(df, ["wf"], ["x"], limit)).sort_values("id")
    np.testing.assert_allclose(
        filled_df.x,
        [*series.interpolate("time", limit=limit, limit_direction="both"), np.nan],
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_spline_imputation_recovers_polynomial_of_same_order(spark, order):
    hours = np.random.default_rng(order).integers(0, 4, 400).cumsum().tolist()
    rows = [
        (i, "a", START + timedelta(hours=h), 280 + (h / 300 - 1) ** order)
        for i, h in enumerate(hours)
    ]
    rows += [(i, "too short", START + timedelta(hours=i), 1.0) for i in (2, 3)]
    df = spark.createDataFrame(
        rows, "id long, wf string, valid_time timestamp_ntz, t double"
    )
    imputed_df = to_pandas(impute_with_splines(df, ["wf"], "t", "id % 8 = 3", order))
    errors = (imputed_df.estimate - imputed_df.actual).abs().groupby(imputed_df.method)
    assert errors.size().to_dict() == {"polynomial": 50, "spline": 50}
    assert errors.max()["polynomial"] < 1e-9 and errors.max()["spline"] < 0.01


def test_correlations_with_constant_column_are_null(spark):
    df = derive(
        spark.range(0, 5000, 1, 7),
        g="1",
        flat="0.1D",
        a="double(id)",
        b="nullif(pow(id, 3), 8)",
    )
    actual = {
        (row.var_a, row.var_b): row[3:]
        for row in compute_correlations(df, ["g"], ["a", "b", "flat"]).collect()
    }
    assert (actual["a", "flat"], actual["b", "flat"]) == (
        (5000, None, None),
        (4999, None, None),
    )
    assert actual["a", "b"] == pytest.approx((4999, 0.9165, 1), abs=1e-3)


def test_production_bins_include_upper_edge(spark):
    edges = [0.025 + i * 0.1 for i in range(40)]
    values = [*edges, *np.nextafter(edges, 9).tolist(), 9.0]
    hourly_df = derive(
        spark.createDataFrame(zip(values), "production double"),
        wf="'a'",
        u="1D",
        v="1D",
    )
    settings_df = spark.createDataFrame(
        [("a", 0.97, 0.1, 0.9, "scalar", 5.0, "KNN", 2)], SCHEMAS["farm_settings"]
    )
    bins = dict(
        with_production_bin(hourly_df, compute_farm_thresholds(hourly_df, settings_df))
        .select("production", "bin")
        .collect()
    )
    assert [bins[x] for x in values] == [None, *range(39), *range(40), None]
    with pytest.raises(Exception, match="unusable outlier settings for a"):
        compute_farm_thresholds(hourly_df, derive(settings_df, threshold_type="'mad'"))


def test_fold_assignment_for_ten_rows(spark):
    numbered_df = spark.range(10).selectExpr("id AS row_no", "10 AS n_rows")

    def collect_test_rows(folds_df):
        return sorted(
            map(
                tuple, folds_df.where("NOT is_train").select("fold", "row_no").collect()
            )
        )

    assert collect_test_rows(with_expanding_folds(numbered_df, 3)) == [
        (0, 4),
        (0, 5),
        (1, 6),
        (1, 7),
        (2, 8),
        (2, 9),
    ]
    assert (
        with_expanding_folds(numbered_df, 3, with_refit=True)
        .where("fold = 3 AND is_train")
        .count()
        == 10
    )
    assert collect_test_rows(with_blocked_folds(numbered_df, 3)) == [
        (0, 2),
        (1, 5),
        (2, 8),
    ]
    assert collect_test_rows(derive(with_holdout_split(numbered_df), fold="0")) == [
        (0, 9)
    ]


def test_feature_set_supports_all_flag_combinations(spark, small_dir):
    hourly_df = read_table(spark, small_dir, "farm_hours")
    for flags in product([False, True], repeat=4):
        feature_set = FeatureSet(*flags)
        assert feature_set.expand(hourly_df).select(*feature_set.names).columns == list(
            dict.fromkeys(feature_set.names)
        )
    assert FeatureSet(time=False, cyclic=True).names == [
        "t",
        "clct",
        "wspeed",
        "wdir_sin",
        "wdir_cos",
    ]


def test_unpivot_runs_can_repeat_rows_per_variable(spark, small_dir):
    raw_df = read_table(spark, small_dir, "nwp_train")
    repeated_df = unpivot_runs(raw_df, ["id"], once_per_variable=True)
    assert repeated_df.count() == 102 * raw_df.count()
    assert_same_rows(repeated_df.distinct(), unpivot_runs(raw_df, ["id"]))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    n_points=st.integers(1, 700),
    n_axes=st.integers(1, 4),
    k=st.integers(1, 60),
    levels=st.sampled_from([1, 3, 12, 10_000]),
    metric=st.sampled_from(["euclidean", "manhattan", "chebyshev"]),
)
def test_nearest_point_search_matches_brute_force(n_points, n_axes, k, levels, metric):
    rng = np.random.default_rng(n_points)
    points = rng.integers(0, levels, (n_points, n_axes)).astype(float)
    queries = rng.integers(-levels, 2 * levels, (150, n_axes)).astype(float)
    pairwise_distances = brute_force.distances(queries, points, metric)
    indices, distances = find_nearest_points(points, queries, k, metric)
    np.testing.assert_array_equal(
        indices, np.argsort(pairwise_distances, axis=1, kind="stable")[:, :k]
    )
    np.testing.assert_array_equal(
        distances, round_distances(np.sort(pairwise_distances, axis=1))[:, :k]
    )


def test_distance_ties_ignore_floating_point_error():
    points = np.array([[0.1, 0.2], [0.3, 0.0]])
    indices, distances = find_nearest_points(points, np.zeros((1, 2)), 1, "manhattan")
    assert (
        points[0].sum() > points[1].sum()
        and indices == 0
        and distances == pytest.approx(0.3, rel=1e-12)
    )


def test_neighbour_join_is_exact_with_many_duplicate_points(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(cells, "PROBES_PER_BLOCK", 10)
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [
            rng.integers(0, 4, 3000),
            rng.integers(0, 60, 3000),
            rng.normal(size=3000).round(1),
        ]
    )
    x[::3], x[7], is_train = (1, 30, 0), (500, -500, 0), np.arange(3000) % 7 != 0
    rows = [("a", i, x[i].tolist(), float(i), bool(is_train[i])) for i in range(3000)]
    rows.append(("without history", -1, [0.0] * 3, 0.0, False))
    configure(BLOCK_ROWS_KEY, 40)
    examples_df = spark.createDataFrame(
        rows, "wf string, id long, x array<double>, y double, is_train boolean"
    )
    actual = to_pandas(list_neighbours(examples_df, ["wf"], 6)).sort_values(
        ["id", "rank"]
    )
    x_scaled = (10 * x).round()
    nearest_indices = np.argsort(
        brute_force.distances(x_scaled[~is_train], x_scaled[is_train]),
        axis=1,
        kind="stable",
    )[:, :6]
    np.testing.assert_array_equal(
        actual.neighbour_id, np.flatnonzero(is_train)[nearest_indices].ravel()
    )
    np.testing.assert_array_equal(actual.neighbour_y, actual.neighbour_id)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialise(outer_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3
