"""Expressions for TIMESTAMP_NTZ values. None of them depends on the session time zone."""

from __future__ import annotations

from datetime import datetime

TIME_FORMAT = "dd/MM/yyyy HH:mm"
TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}\z"


def parse_time(text: str) -> str:
    """Parse `text` strictly as dd/MM/yyyy HH:mm, returning null if it is invalid. Whitespace is not trimmed."""
    year, month, day, time_of_day = (
        f"substr({text}, {TIME_FORMAT.index(field) + 1}, {len(field)})"
        for field in ("yyyy", "MM", "dd", "HH:mm")
    )
    iso = f"concat({year}, '-', {month}, '-', {day}, ' ', {time_of_day})"
    return f"CASE WHEN {text} RLIKE r'{TIME_PATTERN}' THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def format_time(timestamp: str) -> str:
    """Format a timestamp as dd/MM/yyyy HH:mm. Unlike `date_format`, this never converts via the session time zone."""
    return f"to_csv(struct({timestamp}), map('timestampNTZFormat', '{TIME_FORMAT}'))"


def time_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal that supports predicate pushdown."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def seconds_between(start: str, end: str) -> str:
    """Compute the elapsed seconds as a double, with microsecond precision."""
    return f"double(CAST({end} - {start} AS DECIMAL(20, 6)))"
