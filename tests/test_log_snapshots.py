"""Tests that snapshots keep an append log cheap to open without dropping, duplicating or reordering loads."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import get_data_file_mtimes
from windrow.sources.manifests import Manifest
from windrow.sources.stores import AppendLog


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def count_input_dirs(df: DataFrame) -> int:
    return len({Path(file).parent for file in df.inputFiles()})


def test_snapshot_compacts_loads_into_one_directory_and_unpublished_snapshot_is_ignored(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4)
    for load in range(1000):
        (tmp_path / f"load={load}").mkdir()
        pq.write_table(
            pa.table({"id": [load]}), tmp_path / f"load={load}/part-0.parquet"
        )
        (tmp_path / f"load={load}/_SUCCESS").touch()
    log = AppendLog(spark, str(tmp_path), "id bigint")
    mtimes_before = get_data_file_mtimes(tmp_path)
    assert log.snapshot() == 1 and count_input_dirs(log.read()) == 1
    log.append(spark.range(1000, 1001))
    log.append(spark.range(-5, 0), load=17)

    unpublished = log.write_snapshot()
    assert (
        ids(log.read()) == log.loads() == list(range(1001))
        and count_input_dirs(log.read()) == 2
    )
    log.append(spark.range(1001, 1002))
    with pytest.raises(ValueError, match="has changed"):
        log.publish(unpublished)
    assert (
        log.snapshot() == 2
        and ids(log.read()) == list(range(1002))
        and count_input_dirs(log.read()) == 1
    )
    assert (
        ids(log.read_snapshot(1)) == list(range(1000))
        and mtimes_before.items() < get_data_file_mtimes(tmp_path).items()
    )
    assert Manifest.newest(spark, str(tmp_path)).covered == ((0, 1002),)


@pytest.mark.parametrize("by_farm", [False, True])
def test_automatic_snapshots_preserve_load_order(spark, tmp_path, by_farm):
    log = AppendLog(
        spark, str(tmp_path), "wf string, id bigint", by_farm, snapshot_every=2
    )
    for load in (0, 1, 2, 4, 5, 6, 7):
        log.append(
            spark.range(load, load + (load > 1)).selectExpr(
                "string(id % 2) AS wf", "id"
            ),
            load,
        )
    assert [
        segment.n_loads for segment in Manifest.newest(spark, str(tmp_path)).segments
    ] == [4, 2]
    assert ids(log.read()) == [2, 4, 5, 6, 7] and ids(log.latest(["wf"])) == [6, 7]
    assert [load for load in range(9) if not log.has(load)] == [3, 8]


def test_finds_latest_manifest_for_any_manifest_count(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    assert (
        Manifest.newest(spark, log.path) == Manifest()
        and log.snapshot() == 1
        and ids(log.read()) == []
    )
    for version in range(2, 11):
        Manifest(version).publish(spark, log.path)
        assert Manifest.newest(spark, log.path).number == version
    with pytest.raises(FileExistsError):
        Manifest(3).publish(spark, log.path)
