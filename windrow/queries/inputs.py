"""Shared inputs for the modelling queries, derived from the hourly archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.values import all_not_null
from windrow.operators.features import BASIC_FEATURES
from windrow.operators.frames import aggregate_by
from windrow.operators.lookup import attach
from windrow.operators.ordering import number_rows
from windrow.operators.splits import N_FOLDS, is_history, with_split
from windrow.sources.forecast_columns import VARIABLES
from windrow.sources.tables import read_table

MEASURES = (*VARIABLES, "production")
MIN_TRAIN_ROWS = N_FOLDS + 1


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly rows with non-null weather and production, adding the basic features and month-ahead `split`."""
    return with_split(
        BASIC_FEATURES.expand(
            read_table(spark, data_dir, "farm_hours").filter(all_not_null(MEASURES))
        )
    )


def load_training_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete hourly rows before the holdout month."""
    return complete_hours(spark, data_dir).filter(is_history())


def load_numbered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load training features and production with chronological row numbers, for farms with enough rows to train."""
    history = load_training_hours(spark, data_dir).select(
        "wf", "id", "valid_time", *BASIC_FEATURES.names, "production"
    )
    return number_rows(history, ["wf"]).filter(f"n_rows >= {MIN_TRAIN_ROWS}")


def filter_trainable_farms(train_df: DataFrame) -> DataFrame:
    """Filter to farms with at least `MIN_TRAIN_ROWS` training rows."""
    trainable_farms = aggregate_by(train_df, ["wf"], n="count(*)").filter(
        f"n >= {MIN_TRAIN_ROWS}"
    )
    return attach(train_df, trainable_farms.select("wf"), ["wf"])
