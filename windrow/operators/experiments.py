"""Reports over logged training runs and logged grid searches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.functions.values import finite_or_null
from windrow.operators.frames import (
    derive,
    explode_variants,
    top_n_per_group,
    over_clause,
    aggregate_by,
)
from windrow.operators.lookup import attach
from windrow.operators.ordering import count_mean_median, value_distribution
from windrow.operators.splits import N_FOLDS
from windrow.runtime import materialise

METRICS = ("rmse", "mae", "r2", "cape")


def score_to_loss(metric: str, mean_score: str) -> str:
    """Convert a mean score to a loss (lower is better), rounded to nine decimals so summation order can't break ties."""
    return f"round(IF({metric} = 'r2', -{mean_score}, {mean_score}), 9)"


def _scored_runs(runs: DataFrame) -> DataFrame:
    return derive(runs, cape=finite_or_null("scores.cape")).filter(
        "run_status = 'FINISHED' AND cape IS NOT NULL"
    )


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Return the finished run with the lowest CAPE per farm and split date, plus the runner-up algorithm's best CAPE."""
    group_keys = ["wf", "split_date"]
    distinct_runs = (
        _scored_runs(runs)
        .select(*group_keys, "alg", "cape", "run_id", "feature_set", "k_best")
        .distinct()
    )
    best_run_expr = "min(struct(cape, run_id, alg, feature_set, k_best))"
    best_per_alg = aggregate_by(
        distinct_runs, [*group_keys, "alg"], n_runs="count(*)", best=best_run_expr
    )
    ranked_df = derive(
        best_per_alg, rival=f"lead(best) {over_clause(group_keys, 'best')}"
    )
    top_two_df = aggregate_by(
        ranked_df,
        group_keys,
        n_runs="sum(n_runs)",
        winner="min(best)",
        rival="min(rival)",
    )
    best_run_columns = (
        f"winner.{name}" for name in ("run_id", "alg", "feature_set", "k_best", "cape")
    )
    return top_two_df.selectExpr(
        *group_keys,
        "n_runs",
        *best_run_columns,
        "rival.alg AS rival_alg",
        "rival.cape AS rival_cape",
    )


def compare_setups(runs: DataFrame) -> DataFrame:
    """Return farm count, win count and mean and median CAPE per split date and setup, using each farm's latest run."""
    setup_keys = ["split_date", "feature_set", "alg", "k_best"]
    candidates = _scored_runs(runs).filter("k_best IS NOT NULL")
    latest_runs = top_n_per_group(
        candidates, [*setup_keys, "wf"], ["started_at DESC", "run_id DESC"]
    )
    latest_runs = materialise(
        latest_runs.selectExpr(
            *setup_keys,
            "cape",
            f"cape = min(cape) {over_clause(['split_date', 'wf'])} AS won",
        )
    )
    win_counts = aggregate_by(latest_runs, setup_keys, n_wins="count_if(won)")
    summary = count_mean_median(latest_runs, setup_keys, "cape", count="n_farms").join(
        win_counts, setup_keys
    )
    return summary.select(*setup_keys, "n_farms", "n_wins", "mean_cape", "median_cape")


def feature_popularity(runs: DataFrame) -> DataFrame:
    """Count the finished runs and farms that selected each feature, with its share of runs and rank per feature set."""
    run_features = runs.filter("run_status = 'FINISHED'").selectExpr(
        "run_id",
        "wf",
        "feature_set",
        "array_distinct(array_compact(selected_features)) AS features",
    )
    exploded_df = run_features.distinct().selectExpr(
        "wf", "feature_set", "posexplode(features) AS (position, feature)"
    )
    counts = aggregate_by(
        exploded_df,
        ["feature_set", "feature"],
        n_runs="count(*)",
        n_farms="count(DISTINCT wf)",
        n_led="count_if(position = 0)",
    )
    return derive(
        counts,
        share=f"n_runs / sum(n_led) {over_clause(['feature_set'])}",
        rank=f"rank() {over_clause(['feature_set'], 'n_runs DESC')}",
    ).drop("n_led")


def _candidate_scores(
    fold_scores: DataFrame, n_folds: int, **extra_aggregates: str
) -> DataFrame:
    """Aggregate fold scores per search, candidate and `metric`. The loss, `badness`, is null unless all folds have a value."""
    statistics = {"n_folds": "count", "mean_score": "avg", "std_score": "stddev_pop"}
    aggregates = {
        f"{name}_{metric}": f"{fn}({metric})"
        for metric in METRICS
        for name, fn in statistics.items()
    }
    wide_df = aggregate_by(
        fold_scores.distinct(),
        ["search_id", "candidate"],
        **aggregates,
        **extra_aggregates,
    )
    metrics = [
        {"metric": f"'{metric}'", **{name: f"{name}_{metric}" for name in statistics}}
        for metric in METRICS
    ]
    scores = explode_variants(
        wide_df, ["search_id", "candidate", *extra_aggregates], metrics
    )
    return derive(
        scores,
        badness=f"IF(n_folds = {n_folds}, {score_to_loss('metric', 'mean_score')}, NULL)",
    )


def rank_candidates(fold_scores: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return each candidate's mean score, standard deviation and `rank` for every metric.

    Ties share a rank. Candidates with missing folds have a null rank.
    """
    group_keys = ["search_id", "metric"]
    scores = materialise(
        _candidate_scores(
            fold_scores.select("search_id", "candidate", "fold", *METRICS), n_folds
        )
    )
    ranks = value_distribution(scores, group_keys, "badness").selectExpr(
        *group_keys, "badness", "int(n_before + 1) AS rank"
    )
    ranked_df = attach(
        scores.filter("badness IS NOT NULL"), ranks, [*group_keys, "badness"]
    )
    return (
        scores.filter("badness IS NULL")
        .unionByName(ranked_df, allowMissingColumns=True)
        .drop("badness")
    )


def select_winning_candidates(
    fold_scores: DataFrame, n_folds: int = N_FOLDS, refit_metric: str = "cape"
) -> DataFrame:
    """Return the best candidate with no missing folds per search and metric, flagging the one selected for refitting."""
    folds = fold_scores.select(
        "search_id", "candidate", "fold", "candidate_params", *METRICS
    )
    scores = _candidate_scores(
        folds, n_folds, candidate_params="min_by(candidate_params, fold)"
    )
    best_candidates = aggregate_by(
        scores.filter("badness IS NOT NULL"),
        ["search_id", "metric"],
        n_candidates="count(*)",
        best="min(struct(badness, candidate, candidate_params, mean_score, std_score))",
    ).select("search_id", "metric", "n_candidates", "best.*")
    refit_candidate = f"max(IF(metric = '{refit_metric}', candidate, NULL)) {over_clause(['search_id'])}"
    return derive(best_candidates, is_refit=f"candidate <=> {refit_candidate}").drop(
        "badness"
    )
