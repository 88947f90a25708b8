"""Test reports over logged model runs and hyperparameter searches, using synthetic data small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from windrow.operators import experiments
from windrow.operators.information import binned_mutual_information
from windrow.sources.tables import SCHEMAS

DATE = datetime(2018, 12, 14, 23)


@pytest.fixture
def runs(spark):
    def make_run(
        run_id: int,
        wf: str,
        alg: str,
        cape: float | None,
        features: list | None,
        status: str = "FINISHED",
    ):
        started_at = datetime(2019, 1, run_id)
        return (
            run_id,
            wf,
            alg,
            DATE,
            "basic",
            started_at,
            status,
            2,
            features,
            [],
            (1.0, 1.0, 0.5, cape),
            None,
        )

    rows = [
        make_run(1, "north", "KNN", 20.0, ["wspeed", "t"]),
        make_run(1, "north", "KNN", 20.0, ["wspeed", "t"]),
        make_run(2, "north", "KNN", 30.0, ["wspeed", "wspeed"]),
        make_run(3, "north", "RF", 20.0, ["wspeed", "wdir"]),
        make_run(4, "north", "SVM", 1.0, ["t"], "FAILED"),
        make_run(5, "north", "MARS", math.nan, None),
        make_run(6, "south", "KNN", 50.0, ["wdir", "wspeed"]),
    ]
    return spark.createDataFrame(rows, SCHEMAS["model_runs"])


@pytest.fixture
def fold_scores(spark):
    """Return two-fold CV scores. Candidates 0 and 1 tie on CAPE, 2 has the best R2, and 3 would win but is missing a fold."""
    scores_by_candidate = {
        0: [(10, 0.1), (30, 0.3)],
        1: [(20, 0.4), (20, 0.4)],
        2: [(25, 0.9), (35, 0.7)],
        3: [(1, 1.0)],
    }
    rows = [
        (
            7,
            "north",
            "KNN",
            candidate,
            f"k={candidate}",
            fold,
            1.0,
            1.0,
            r2,
            float(cape),
            0.1,
        )
        for candidate, folds in scores_by_candidate.items()
        for fold, (cape, r2) in enumerate(folds)
    ]
    return spark.createDataFrame([*rows, rows[0]], SCHEMAS["cv_scores"])


def test_earliest_run_wins_ties_and_runner_up_uses_different_algorithm(runs):
    best_runs_df = experiments.select_best_runs(runs).select(
        "wf", "n_runs", "run_id", "alg", "cape", "rival_alg", "rival_cape"
    )
    assert sorted(best_runs_df.collect()) == [
        ("north", 3, 1, "KNN", 20, "RF", 20),
        ("south", 1, 6, "KNN", 50, None, None),
    ]


def test_compare_setups_uses_latest_run_per_farm(runs):
    comparison_df = experiments.compare_setups(runs).select(
        "alg", "n_farms", "n_wins", "mean_cape", "median_cape"
    )
    assert sorted(comparison_df.collect()) == [
        ("KNN", 2, 1, 40, 40),
        ("RF", 1, 1, 20, 20),
    ]


def test_features_are_counted_once_per_finished_run(runs):
    counts_df = experiments.feature_popularity(runs).select(
        "feature", "n_runs", "n_farms", "share", "rank"
    )
    assert sorted(counts_df.collect()) == [
        ("t", 1, 1, 0.25, 3),
        ("wdir", 2, 2, 0.5, 2),
        ("wspeed", 4, 2, 1, 1),
    ]


def test_tied_candidates_share_rank_and_incomplete_candidates_are_unranked(fold_scores):
    ranked_df = experiments.rank_candidates(fold_scores, n_folds=2).filter(
        "metric = 'cape'"
    )
    actual = ranked_df.select(
        "candidate", "n_folds", "mean_score", "std_score", "rank"
    ).collect()
    assert sorted(actual) == [
        (0, 2, 20, 10, 1),
        (1, 2, 20, 0, 1),
        (2, 2, 30, 5, 3),
        (3, 1, 1, 0, None),
    ]


def test_selects_best_candidate_per_metric_and_refits_on_cape(fold_scores):
    winners_df = experiments.select_winning_candidates(fold_scores, n_folds=2)
    actual = winners_df.select(
        "metric", "n_candidates", "candidate", "is_refit"
    ).collect()
    assert sorted(actual) == [
        ("cape", 3, 0, True),
        ("mae", 3, 0, True),
        ("r2", 3, 2, False),
        ("rmse", 3, 0, True),
    ]


def test_binned_mutual_information_matches_known_values(spark):
    df = spark.range(100).selectExpr(
        "'a' AS wf", "id AS y", "-id AS copy", "id DIV 50 AS half", "id % 10 AS digit"
    )
    scores_df = binned_mutual_information(
        df, ["wf"], ["copy", "half", "digit"], "y"
    ).select("feature", "score")
    assert dict(scores_df.collect()) == pytest.approx(
        {"copy": math.log(10), "half": math.log(2), "digit": 0}
    )
