"""Aggregates and transforms that return null instead of raising an error when the result is undefined."""

from __future__ import annotations


def has_multiple_values(value: str) -> str:
    """Aggregate: whether there is more than one distinct value. Unlike a variance check, this has no rounding error."""
    return f"min({value}) < max({value})"


def spread(value: str) -> str:
    """Aggregate: the population standard deviation for use as a scaling divisor, or 1 for a constant column."""
    return f"CASE WHEN {has_multiple_values(value)} AND stddev_pop({value}) > 0 THEN stddev_pop({value}) ELSE 1D END"


def correlation(a: str, b: str) -> str:
    """Aggregate: the Pearson correlation of two non-null columns, or null if either is constant."""
    ratio = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return f"CASE WHEN {has_multiple_values(a)} AND {has_multiple_values(b)} THEN {ratio} END"


def cape(absolute_error: str, energy: str, absolute_energy: str) -> str:
    """Compute the cumulated absolute percentage error (CAPE) from three sums, or null if net energy is near zero."""
    return f"CASE WHEN abs({energy}) > 1e-14 * {absolute_energy} THEN try_divide(100 * {absolute_error}, {energy}) END"


def error_metrics(
    actual: str = "production", predicted: str = "prediction"
) -> dict[str, str]:
    """Return aggregate expressions for rmse, mae, r2 and cape, keyed by metric name."""
    error = f"({predicted} - {actual})"
    return {
        "rmse": f"sqrt(avg({error} * {error}))",
        "mae": f"avg(abs({error}))",
        "r2": f"CASE WHEN {has_multiple_values(actual)} THEN 1 - try_divide(avg({error} * {error}), var_pop({actual})) END",
        "cape": cape(f"sum(abs({error}))", f"sum({actual})", f"sum(abs({actual}))"),
    }


def percentage_error(actual: str, estimate: str) -> str:
    """Compute the absolute error of an estimate as a percentage of the actual value."""
    return f"try_divide(100 * abs({estimate} - {actual}), {actual})"


def yeo_johnson(value: str, exponent: str) -> str:
    """Apply the Yeo-Johnson power transform, using `exponent` for positive values and 2 - `exponent` for negatives."""
    power = f"IF({value} < 0, 2 - {exponent}, {exponent})"
    log = f"log1p(abs({value}))"
    return f"(signum({value}) * coalesce(try_divide(expm1({power} * {log}), {power}), {log}))"


def inverse_yeo_johnson(value: str, exponent: str) -> str:
    """Invert `yeo_johnson`, returning null for values outside the transform's range."""
    power = f"IF({value} < 0, 2 - {exponent}, {exponent})"
    log = f"IF({power} = 0, abs({value}), try_divide(log1p({power} * abs({value})), {power}))"
    return f"(signum({value}) * expm1({log}))"
