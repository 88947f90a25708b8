"""Column layout of the raw weather tables. Each column name encodes the model, forecast run and variable."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

VARIABLES = ("u", "v", "t", "clct")
DAYS_BEFORE = (2, 1, 0)

# The rightmost columns of a raw table are published after the day-ahead forecast deadline.
N_LATE_COLUMNS = 9


@dataclass(frozen=True)
class WeatherModel:
    """Run hours, variables and wind height of a numerical weather prediction (NWP) model."""

    run_hours: tuple[int, ...]
    variables: tuple[str, ...]
    wind_height_m: int


WEATHER_MODELS = {
    "1": WeatherModel((0, 6, 12, 18), ("u", "v", "t"), 100),
    "2": WeatherModel((0, 12), ("u", "v"), 100),
    "3": WeatherModel((0, 6, 12, 18), ("u", "v", "t"), 100),
    "4": WeatherModel((0, 12), ("u", "v", "clct"), 10),
}

WEATHER_COLUMNS = tuple(
    f"nwp{nwp}_{hour:02d}h_d{days}_{variable}"
    for nwp, model in WEATHER_MODELS.items()
    for days in DAYS_BEFORE
    for hour in model.run_hours
    for variable in model.variables
)

_COLUMN_NAME_PATTERN = re.compile(r"nwp(\d+)_(\d\dh)_d(\d+)_([a-z]+)")


@dataclass(frozen=True)
class ForecastRun:
    """A weather model run, initialised at hour `run`, `days_before` days before the target day."""

    nwp: str
    run: str
    days_before: int

    def labels(self) -> dict[str, str]:
        """Return SQL literals for the columns that identify this run in a long-format table."""
        day = f"D-{self.days_before}" if self.days_before else "D"
        return {"nwp": f"'{self.nwp}'", "fc_day": f"'{day}'", "run": f"'{self.run}'"}


def group_columns_by_run(columns: Iterable[str]) -> dict[ForecastRun, dict[str, str]]:
    """Group columns by forecast run and variable, in order of appearance. Non-forecast columns are ignored."""
    columns_by_run: dict[ForecastRun, dict[str, str]] = {}
    for match in filter(None, map(_COLUMN_NAME_PATTERN.fullmatch, columns)):
        nwp, run, days, variable = match.groups()
        columns_by_run.setdefault(ForecastRun(nwp, run, int(days)), {})[
            variable
        ] = match.string
    return columns_by_run


def group_columns_by_variable(
    columns: Iterable[str],
) -> dict[tuple[str, str], list[str]]:
    """Group columns by (model, variable), ordered from the earliest run to the latest."""
    columns_by_run = group_columns_by_run(columns)
    columns_by_variable: dict[tuple[str, str], list[str]] = {}
    for run in sorted(
        columns_by_run, key=lambda run: (run.nwp, -run.days_before, run.run)
    ):
        for variable, name in columns_by_run[run].items():
            columns_by_variable.setdefault((run.nwp, variable), []).append(name)
    return columns_by_variable


def normalise_column_name(header: str) -> str:
    """The column name for a header as weather services spell it: `Time`, `NWP1_06h_D-2_U`, `NWP1_06h_D_U`."""
    name = re.sub(
        r"_d(?:-(\d+))?_", lambda match: f"_d{match[1] or 0}_", header.lower()
    )
    return "time_text" if name == "time" else name


def get_weather_columns(columns: Iterable[str]) -> list[str]:
    """Return the forecast value columns, preserving their order."""
    return [name for name in columns if _COLUMN_NAME_PATTERN.fullmatch(name)]
