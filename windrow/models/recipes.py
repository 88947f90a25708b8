"""Preprocessing shared by all models: power transform, standardisation, feature selection and target transform.

The steps are fitted per training set and stored as table rows, so they are applied with a join and a column expression.
A recipe holds all fitted parameters for one training set. A setup is a recipe specialised for one combination of `alg`,
`k_best` and `params`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from windrow.functions.statistics import inverse_yeo_johnson
from windrow.functions.values import finite_or_null, string_array_literal
from windrow.operators.frames import derive, max_count, aggregate_by
from windrow.operators.information import knn_mutual_information
from windrow.operators.lookup import LookupTable
from windrow.operators.scaling import fit_power_transforms, power_transform_expr
from windrow.runtime import materialise

SETUP_FIELDS = """alg string, k_best int, params string, n_train bigint,
    inputs array<struct<feature: string, exponent: double, centre: double, spread: double>>,
    target struct<exponent: double, centre: double, spread: double, peak: double>"""

_TRANSFORM_FIELDS = ("exponent", "centre", "spread")


def fit_preprocessors(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    max_rows: int | None = None,
    timed: bool = False,
) -> DataFrame:
    """Fit one recipe per training set, with `n_train`, two target transforms, `inputs` and the fit time in `seconds`.

    `inputs` lists each feature's fitted transform in descending order of mutual information with production. `timed`
    is passed to `fit_power_transforms`.
    """

    def target_transform_expr(fields: str) -> str:
        return f"first(IF(feature = 'production', struct({fields}, maximum AS peak), NULL)) IGNORE NULLS"

    power_fields = "exponent, psi_mean AS centre, psi_std AS spread"
    fitted_df = aggregate_by(
        fit_power_transforms(
            train_df, keys, [*features, "production"], cells_per_unit=32, timed=timed
        ),
        keys,
        n_train="max(n_rows)",
        seconds="sum(seconds)",
        transforms=f"map_from_entries(collect_list(struct(feature, struct(feature, {power_fields}))))",
        power_target=target_transform_expr(power_fields),
        plain_target=target_transform_expr(
            "1D AS exponent, mean AS centre, std AS spread"
        ),
    )
    transform_columns = _flatten_transforms(
        f"transforms['{name}']" for name in features
    )
    transform_lookup = LookupTable(derive(fitted_df, **transform_columns), keys)
    scaled_df = transform_lookup.attach(train_df).selectExpr(
        *keys,
        "id",
        "production",
        *(f"{_to_model_input(name, i)} AS {name}" for i, name in enumerate(features)),
    )
    mutual_info_df = knn_mutual_information(
        scaled_df, keys, features, "production", max_rows
    )
    ranking_expr = "array_sort(collect_list(struct(-score, feature))).feature"
    ranking_df = aggregate_by(
        mutual_info_df, keys, ranked=ranking_expr, ranking_seconds="sum(seconds)"
    )
    recipes_df = derive(
        transform_lookup.table.join(ranking_df, list(keys)),
        inputs="transform(ranked, name -> transforms[name])",
        seconds="seconds + ranking_seconds",
    )
    return materialise(
        recipes_df.drop("transforms", "ranked", "ranking_seconds", *transform_columns)
    )


def build_model_setups(
    recipes_df: DataFrame, keys: Sequence[str], transform_target: bool = False
) -> DataFrame:
    """Build model setups from recipes that have `alg`, `k_best` and `params` columns.

    With `transform_target`, SVMs train on standardised production and other models on power-transformed production.
    """
    return recipes_df.selectExpr(
        *keys,
        "alg",
        "k_best",
        "params",
        "n_train",
        "slice(inputs, 1, k_best) AS inputs",
        f"CASE WHEN {transform_target} THEN IF(alg = 'SVM', plain_target, power_target) END AS target",
    )


def encode(
    df: DataFrame, setups_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Join each row to all matching setups, adding the feature vector `x` and, if `production` exists, the target `y`."""
    missing_feature_error = "raise_error('the rows lack the feature ' || input.feature)"
    position_expr = (
        f"nullif(array_position({string_array_literal(features)}, input.feature), 0)"
    )
    positions_expr = f"transform(inputs, input -> coalesce({position_expr}, {missing_feature_error}))"
    setup_lookup = LookupTable(
        setups_df.selectExpr(
            *keys,
            "alg",
            "k_best",
            "params",
            "inputs",
            "target",
            f"{positions_expr} AS places",
        ),
        keys,
    )
    input_indices = range(
        max(
            max_count(derive(setup_lookup.table, n_inputs="size(places)"), "n_inputs"),
            1,
        )
    )
    flat_columns = _flatten_transforms(f"get(inputs, {i})" for i in input_indices)
    flat_columns |= {f"_place{i}": f"int(get(places, {i})) - 1" for i in input_indices}
    joined_df = setup_lookup.with_columns(
        **flat_columns, _n_inputs="size(places)"
    ).attach(df)
    joined_df = derive(
        joined_df, raw=f"array({', '.join(f'double({name})' for name in features)})"
    )
    value_columns = {f"_value{i}": f"get(raw, _place{i})" for i in input_indices}
    encoded_columns = {
        "x": f"slice(array({', '.join(map(_to_model_input, value_columns, input_indices))}), 1, _n_inputs)"
    }
    if "production" in df.columns:
        encoded_columns["y"] = (
            f"IF(target IS NULL, production, {_apply_transform('production', 'target')})"
        )
    return derive(derive(joined_df, **value_columns), **encoded_columns).drop(
        "inputs", "places", "raw", "_n_inputs", *flat_columns, *value_columns
    )


def inverse_transform_target(value: str) -> str:
    """Return a SQL expression that converts a prediction back to production units.

    Falls back to the training maximum where the `target` transform has no finite inverse.
    """
    inverse_expr = inverse_yeo_johnson(
        f"({value} * target.spread + target.centre)", "target.exponent"
    )
    return f"IF(target IS NULL, {value}, coalesce({finite_or_null(inverse_expr)}, target.peak))"


def restore(predictions: np.ndarray, target_transform: dict | None) -> np.ndarray:
    """NumPy version of `inverse_transform_target` for grid search predictions, which are scored without a DataFrame."""
    if target_transform is None:
        return predictions
    unscaled = predictions * target_transform["spread"] + target_transform["centre"]
    power = np.where(
        unscaled < 0, 2 - target_transform["exponent"], target_transform["exponent"]
    )
    with np.errstate(all="ignore"):
        log_values = np.where(
            power == 0, np.abs(unscaled), np.log1p(power * np.abs(unscaled)) / power
        )
        production = np.sign(unscaled) * np.expm1(log_values)
    return np.where(np.isfinite(production), production, target_transform["peak"])


def _apply_transform(value: str, transform: str) -> str:
    return power_transform_expr(
        value, f"{transform}.exponent", f"{transform}.centre", f"{transform}.spread"
    )


def _flatten_transforms(transforms: Iterable[str]) -> dict[str, str]:
    """Flatten transform structs into indexed columns, since Spark's code generation doesn't cover lambda expressions."""
    return {
        f"_{field}{i}": f"{transform}.{field}"
        for i, transform in enumerate(transforms)
        for field in _TRANSFORM_FIELDS
    }


def _to_model_input(value: str, number: int) -> str:
    """Return a SQL expression that applies the transform at index `number` to `value` and casts the result to float.

    Single precision halves the shuffle size and drops the low-order digits, which vary with summation order.
    """
    return f"float({power_transform_expr(value, *(f'_{field}{number}' for field in _TRANSFORM_FIELDS))})"
