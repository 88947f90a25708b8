"""Run log compaction, which keeps the log fast to read."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.frames import derive
from windrow.runtime import new_shared_path
from windrow.sources.records import RunEntries
from windrow.sources.tables import read_table


def compact_run_log(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2019, 2, 11),
    second_cutoff: date = date(2019, 3, 4),
) -> DataFrame:
    """Append runs in weekly batches and snapshot on two Mondays, simulating an interruption of the second snapshot.

    Returns three reads of the log, labelled by `reading`: 'stopped' right after the interruption, 'final' after
    replaying the first week and appending the remaining weeks, and 'first' for the first snapshot alone.
    """
    runs = read_table(spark, data_dir, "model_runs")
    path = new_shared_path(spark, "run-log")
    mondays = sorted(
        monday
        for (monday,) in runs.selectExpr("trunc(date(started_at), 'week')")
        .distinct()
        .collect()
    )

    def open_entries() -> RunEntries:
        return RunEntries(spark, path)

    def append_weeks(week_starts: Iterable[date]) -> None:
        for monday in week_starts:
            start = f"TIMESTAMP_NTZ '{monday}'"
            open_entries().append(
                runs.filter(
                    f"started_at >= {start} AND started_at < {start} + INTERVAL 7 DAYS"
                )
            )

    append_weeks(monday for monday in mondays if monday < first_cutoff)
    first_snapshot = open_entries().log.snapshot()
    append_weeks(monday for monday in mondays if first_cutoff <= monday < second_cutoff)
    open_entries().log.write_snapshot()
    log_states = {"stopped": open_entries().read()}
    open_entries().log.snapshot()
    append_weeks(
        [*mondays[:1], *(monday for monday in mondays if monday >= second_cutoff)]
    )
    log_states |= {
        "final": open_entries().read(),
        "first": open_entries().log.read_snapshot(first_snapshot),
    }
    labelled_dfs = (
        derive(df, reading=f"'{name}'").select("reading", *df.columns)
        for name, df in log_states.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
