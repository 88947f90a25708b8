"""Build and write feature sets from prepared hourly data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.functions.values import all_not_null, string_array_literal
from windrow.operators.frames import derive
from windrow.operators.information import knn_mutual_information, rank_features
from windrow.operators.splits import with_split
from windrow.plans.workspace import Run, PipelineTables
from windrow.runtime import run_concurrently, materialise


def load_archive_hours(run: Run) -> DataFrame:
    """Load the archive of blended hourly data and label rows as train or test by the split date."""
    return with_split(run.table("farm_hours"), run.options.last_train_hour)


def build_for_evaluation(run: Run) -> None:
    """Write the feature sets for model evaluation, and each farm's features ranked by mutual information."""
    tables = run.workspace.evaluation
    options = run.options
    hours_df = (
        load_archive_hours(run)
        if options.hours_from == "archive"
        else materialise(tables.prepared_hours(options.farm))
    )
    features_df = options.feature_set.expand(hours_df)
    feature_names = options.feature_set.names

    def write_ranking() -> None:
        train_df = features_df.filter(
            f"split = 'train' AND {all_not_null([*feature_names, 'production'])}"
        )
        scores_df = knn_mutual_information(
            train_df, ["wf"], feature_names, "production"
        )
        tables.feature_ranking.replace(rank_features(scores_df, ["wf"]), options.farm)

    run_concurrently(
        run.spark, lambda: _write_features(run, tables, features_df), write_ranking
    )


def build_for_submission(run: Run) -> None:
    """Write the feature sets for the full history and the forecast period."""
    tables = run.workspace.submission
    _write_features(
        run,
        tables,
        run.options.feature_set.expand(
            materialise(tables.prepared_hours(run.options.farm))
        ),
    )


def _write_features(run: Run, tables: PipelineTables, features_df: DataFrame) -> None:
    farm = run.options.farm
    feature_set = run.options.feature_set
    feature_names_df = derive(
        features_df.select("wf").distinct(),
        features=string_array_literal(feature_set.names),
    )
    run_concurrently(
        run.spark,
        lambda: tables.expanded(feature_set.derived_names).replace(features_df, farm),
        lambda: tables.model_input(feature_set.names).replace(features_df, farm),
        lambda: tables.feature_names.replace(feature_names_df, farm),
    )
