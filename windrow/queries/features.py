"""Feature engineering, scaling and selection queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.features import (
    BASIC_FEATURES,
    CYCLIC_FEATURES,
    FeatureSet,
    with_pairwise_products,
)
from windrow.operators.frames import derive, explode_variants, repartition_if_small
from windrow.operators.information import (
    binned_mutual_information,
    knn_mutual_information,
    rank_features,
)
from windrow.operators.lookup import attach
from windrow.operators.scaling import (
    fit_power_transforms,
    power_transform_expr,
    standardise,
)
from windrow.operators.splits import is_history, with_split
from windrow.queries.inputs import MIN_TRAIN_ROWS, complete_hours, load_training_hours
from windrow.sources.tables import read_table


def cyclic_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 14 features per hour, including cyclic time and direction encodings and speed/temperature interactions."""
    return _load_features(spark, data_dir, CYCLIC_FEATURES)


def inverse_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with inverse temperature (a proxy for air density) and non-cyclic interaction terms."""
    return _load_features(
        spark, data_dir, FeatureSet(inverse_temperature=True, interactions=True)
    )


def pairwise_interactions(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("wspeed", "wdir", "t", "clct"),
) -> DataFrame:
    """Compute the pairwise products of `features` for each hour."""
    features_df = _load_features(spark, data_dir, BASIC_FEATURES).select(
        "id", "wf", *features
    )
    return with_pairwise_products(features_df, features).drop(*features)


def power_transform_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Yeo-Johnson exponent per farm and feature, with the mean and standard deviation used for scaling."""
    transform_params = fit_power_transforms(
        load_training_hours(spark, data_dir), ["wf"], BASIC_FEATURES.names
    )
    return transform_params.select(
        "wf", "feature", "n_rows", "exponent", "psi_mean", "psi_std"
    )


def power_transform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise train and test features using the power transform fitted on each farm's training rows."""
    variants = [
        {"feature": f"'{name}'", "x": f"double({name})"}
        for name in BASIC_FEATURES.names
    ]
    long_df = explode_variants(
        complete_hours(spark, data_dir), ["id", "wf", "split"], variants
    )
    scaled_expr = power_transform_expr("x", "exponent", "psi_mean", "psi_std")
    joined_df = attach(long_df, power_transform_fit(spark, data_dir), ["wf", "feature"])
    return joined_df.selectExpr(
        "id", "feature", "wf", "split", "x", "exponent", f"{scaled_expr} AS scaled"
    )


def standardise_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise production by each farm's training mean and standard deviation, and add the inverse transform."""
    metered = with_split(
        read_table(spark, data_dir, "farm_hours").filter("production IS NOT NULL")
    )
    scaled = standardise(metered, ["wf"], "production", fit_on=is_history())
    return scaled.selectExpr(
        "id",
        "wf",
        "split",
        "centre",
        "spread",
        "scaled",
        "scaled * spread + centre AS restored",
    )


def mutual_information_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each farm's features by a k-NN estimate of their mutual information with production."""
    scores = knn_mutual_information(
        load_training_hours(spark, data_dir), ["wf"], BASIC_FEATURES.names, "production"
    )
    return rank_features(
        scores.filter(f"n_rows >= {MIN_TRAIN_ROWS}").drop("seconds"), ["wf"]
    )


def select_best_features(
    spark: SparkSession, data_dir: str, k_best: int = 2
) -> DataFrame:
    """Rank each farm's features by quantile-binned mutual information and flag the top `k_best` as `selected`."""
    scores = binned_mutual_information(
        repartition_if_small(load_training_hours(spark, data_dir)),
        ["wf"],
        BASIC_FEATURES.names,
        "production",
    )
    return derive(
        rank_features(scores, ["wf"], by="round(score, 9)"),
        selected=f"rank <= {k_best}",
    )


def _load_features(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet
) -> DataFrame:
    return feature_set.expand(read_table(spark, data_dir, "farm_hours")).select(
        "id", "wf", *feature_set.names
    )
