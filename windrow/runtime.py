"""Spark session utilities: size limits, shared scratch storage and shipping this package to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from windrow.sources import files

BLOCK_ROWS_KEY = "spark.windrow.blockRows"
BROADCAST_BYTES_KEY = "spark.windrow.broadcastBytes"
CARRIED_PIECES_KEY = "spark.windrow.carriedPieces"
CHECKPOINT_PASSES_KEY = "spark.windrow.checkpointPasses"
TASK_BYTES_KEY = "spark.windrow.taskBytes"

# Spark's size estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_SIZE = 1 << 60

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def block_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for one group in a Python task; larger groups are split into blocks."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(16 << 20)))


def get_max_state_chunks(spark: SparkSession) -> int:
    """Return the approximate limit on chunks of per-row learner state held on executors. The setting is per core."""
    return (
        int(spark.conf.get(CARRIED_PIECES_KEY, "32"))
        * spark.sparkContext.defaultParallelism
    )


def get_checkpoint_interval(spark: SparkSession) -> int:
    """Return the approximate number of passes over a large dataset between learner checkpoints.

    This is also about how many passes must be recomputed after an executor is lost.
    """
    return int(spark.conf.get(CHECKPOINT_PASSES_KEY, "20"))


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the partition count for CPU-bound work, which AQE would coalesce because its input looks small.

    The count is `waves` tasks per core, and on a cluster at least `spark.sql.shuffle.partitions`.
    """
    n_tasks = waves * spark.sparkContext.defaultParallelism
    return (
        n_tasks
        if _is_local(spark)
        else max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_task_count(rows: DataFrame, waves: int = 1) -> int:
    """Return `get_task_count`, raised if needed to keep estimated input per task within `spark.windrow.taskBytes`."""
    return max(get_task_count(rows.sparkSession, waves), _get_task_count_by_size(rows))


def estimate_iterative_partitions(rows: DataFrame) -> int:
    """Like `estimate_task_count`, but with a baseline of one partition per core.

    Iterative jobs scan each partition hundreds of times, so even empty partitions add overhead.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, _get_task_count_by_size(rows)
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source tables of `rows` from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, which every executor can access.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    return f"{_get_shared_root(spark).rstrip('/')}/windrow-{label}-{uuid.uuid4().hex}"


def checkpoint(spark: SparkSession, state: RDD) -> None:
    """Mark `state` for checkpointing, so its next job saves it to shared storage and truncates its lineage."""
    root = _get_shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    state.checkpoint()


def discard_checkpoint(spark: SparkSession, state: RDD) -> None:
    """Delete the checkpoint files of `state`. Call this only when nothing depends on them any more."""
    file_system, hadoop_path = files.locate(spark, state.getCheckpointFile())
    file_system.delete(hadoop_path, True)


def write_scratch(
    rows: DataFrame,
    options: Mapping[str, str] = files.PARQUET_OPTIONS,
    by: Sequence[str] = (),
) -> str:
    """Write `rows` to a new scratch table in shared storage and return its path. It is deleted on application exit.

    `by` lists the partition columns.
    """
    path = new_shared_path(rows.sparkSession, "scratch")
    scratch_paths = _scratch_tables.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    rows.write.options(**options).parquet(path, partitionBy=list(by) or None)
    file_system, hadoop_path = files.locate(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read it back, to truncate the lineage and survive executor loss."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialise`, but delete the table on context exit. Intended for large intermediate results."""
    path = write_scratch(rows)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        _delete_scratch(rows.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written in this context on exit. Intended for jobs that persist their own results."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            _delete_scratch(spark, path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override built-in Spark settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = new_shared_path(spark, "code") + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _get_task_count_by_size(rows: DataFrame) -> int:
    return -(
        -estimate_input_bytes(rows)
        // int(rows.sparkSession.conf.get(TASK_BYTES_KEY, str(64 << 20)))
    )


def _delete_scratch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.locate(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="windrow-"))
        root = sc.getCheckpointDir()
    return root


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _iter_modules(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
