"""Meteorological formulas. `u` and `v` are the eastward and northward wind components in m/s."""

from __future__ import annotations

# Turbine hub height, wind shear exponent over open land, and 0 degrees Celsius in kelvin.
HUB_HEIGHT_M = 50
SHEAR_EXPONENT = 0.14
FREEZING_POINT_K = 273.15


def wind_speed(u: str = "u", v: str = "v") -> str:
    """Compute the magnitude of the wind vector."""
    return f"sqrt({u} * {u} + {v} * {v})"


def wind_direction(u: str = "u", v: str = "v") -> str:
    """Compute the direction the wind blows from, in degrees clockwise from north: in (0, 360], or 0 when calm."""
    bearing = f"(90D - degrees(atan2(-{v}, -{u})))"
    return f"CASE WHEN {u} = 0 AND {v} = 0 THEN 0D WHEN {bearing} <= 0 THEN {bearing} + 360D ELSE {bearing} END"


def wind_speed_at_hub_height(speed: str, height_m: str) -> str:
    """Extrapolate a wind speed from its forecast height to hub height using the wind profile power law."""
    return f"{speed} * pow({HUB_HEIGHT_M}D / {height_m}, {SHEAR_EXPONENT}D)"


def kelvin_to_celsius(kelvin: str) -> str:
    """Convert a temperature from kelvin to degrees Celsius."""
    return f"{kelvin} - {FREEZING_POINT_K}D"


def cyclical_encode(column: str, period: int) -> dict[str, str]:
    """Encode a periodic column as `<column>_sin` and `<column>_cos`, which are continuous across the cycle boundary."""
    angle = f"2 * pi() * {column} / {period}"
    return {f"{column}_sin": f"sin({angle})", f"{column}_cos": f"cos({angle})"}
