"""Expressions for null handling, clamping, strict parsing and exact percentages."""

from __future__ import annotations

from collections.abc import Iterable

NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ID_PATTERN = r"\A[0-9]{1,18}\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def clip_negative_to_zero(value: str) -> str:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return f"CASE WHEN {value} < 0 THEN 0D ELSE {value} END"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def parse_number(text: str) -> str:
    """Parse `text` strictly as a finite decimal number, returning null if it is invalid."""
    return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_id(text: str) -> str:
    """Parse `text` as an id of 1 to 18 ASCII digits, returning null if it is invalid."""
    return f"CASE WHEN {text} RLIKE r'{ID_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def percentage(count: str, total: str) -> str:
    """Compute 100 * count / total, rounded half to even at two decimals using exact integer arithmetic."""
    quotient = f"((10000L * {count}) DIV {total})"
    twice_remainder = f"(2 * ((10000L * {count}) % {total}))"
    return f"({quotient} + int({twice_remainder} > {total} OR ({twice_remainder} = {total} AND {quotient} % 2 = 1))) / 100D"


def string_array_literal(names: Iterable[str]) -> str:
    """Build a string array literal from identifiers such as feature or algorithm names."""
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"
