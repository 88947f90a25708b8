"""Tests that keyed tables match a reference dict after each upsert, with constant file system cost per load."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from windrow.sources import files
from windrow.sources.keyed import FARM_BUCKETS, MAX_DELTAS, KeyedTable

SCHEMA = "wf string, id bigint, value int"


def create_batch_df(spark, ids: range, value: int, n_farms: int) -> DataFrame:
    df = spark.range(ids.start, ids.stop, ids.step, 1)
    return df.selectExpr(f"'WF' || id % {n_farms} AS wf", "id", f"{value} AS value")


def values(df: DataFrame) -> list[tuple[int, int]]:
    return sorted((row.id, row.value) for row in df.collect())


def count_input_dirs(df: DataFrame) -> int:
    return len({Path(file).parent for file in df.inputFiles()})


def test_upserts_match_reference_dict_with_bounded_deltas_per_partition(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "int(id DIV 1000)")
    expected_states = [{}]
    assert values(table.read()) == []
    shrinking_batches = [range(0, 1000, 3**power) for power in range(6)]
    for load, ids in enumerate([*shrinking_batches, range(0), range(990, 1010)]):
        table.upsert(create_batch_df(spark, ids, load, n_farms=1), load)
        expected_states.append(expected_states[-1] | dict.fromkeys(ids, load))
        assert (
            count_input_dirs(
                table.read(load, [(bucket, 0) for bucket in range(FARM_BUCKETS)])
            )
            <= MAX_DELTAS
        )
    assert count_input_dirs(table.read(3)) == MAX_DELTAS
    for load in (3, 5):
        assert values(table.read(load)) == sorted(expected_states[load + 1].items())
    assert values(table.read()) == sorted(expected_states[-1].items())


def test_uncommitted_load_is_ignored_and_repeated_load_is_a_no_op(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(create_batch_df(spark, range(3), 0, n_farms=2), 0)
    create_batch_df(spark, range(9), -1, n_farms=2).write.parquet(
        f"{tmp_path}/load=1/bucket=0/period=0"
    )
    assert not table.has(1) and values(table.read()) == [(0, 0), (1, 0), (2, 0)]
    for value in (1, 2):
        table.upsert(create_batch_df(spark, range(2, 4), value, n_farms=2), 1)
    assert values(table.read()) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_file_system_calls_are_independent_of_farm_and_load_counts(spark, tmp_path):
    def measure_load_costs(n_farms: int, n_loads: int) -> list[tuple[int, int]]:
        table = KeyedTable(spark, f"{tmp_path}/{n_farms}", SCHEMA, ["id"])
        costs = []
        for load in range(n_loads):
            batch_df = create_batch_df(spark, range(n_farms), load, n_farms)
            with patch.object(files, "locate", wraps=files.locate) as locate_spy:
                existing_df = table.held_before(batch_df, load)
                table.upsert(batch_df, load)
            costs.append(
                (
                    sum(
                        table.path in call.args[1] for call in locate_spy.call_args_list
                    ),
                    count_input_dirs(existing_df),
                )
            )
        return costs[1:]

    ((n_calls, n_dirs),) = set(
        measure_load_costs(200, 9) + measure_load_costs(20_000, 3)
    )
    assert 0 < n_calls < 10 and n_dirs == FARM_BUCKETS
