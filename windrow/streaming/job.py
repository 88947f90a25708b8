"""Base class for streaming jobs that read Parquet files and manage their own output and checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from windrow.runtime import (
    scratch_scope,
    session_settings,
    get_task_count,
    write_scratch,
)
from windrow.sources.stores import AppendLog
from windrow.sources.tables import read_input_stream

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints under `folder`.

    The job can be stopped at any time and restarted on the same folder without losing or double-counting rows.
    Jobs do not set a watermark, because arbitrarily late data must still be processed.
    """

    input_table: str
    """Name of the input table to read as a stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, input_path: str, files_per_batch: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Stream from `input_path`. `trigger` is passed to `DataStreamWriter.trigger`; the default is once a minute."""
        stream_df = read_input_stream(
            self.spark, input_path, self.input_table, files_per_batch
        )
        trigger = trigger or {"processingTime": "1 minute"}
        sinks = self.sinks(stream_df)
        # The checkpoint fixes these on first start: size shuffle partitions to the cores and keep state on disk, off heap.
        state_conf = {
            "spark.sql.shuffle.partitions": get_task_count(self.spark),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        }
        with session_settings(self.spark, state_conf):
            return [
                sink.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, sink in sinks.items()
            ]

    def catch_up(self, input_path: str, files_per_batch: int | None = None) -> None:
        """Process all input available since the last checkpoint, then stop."""
        queries = self.start(input_path, files_per_batch, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def stored(self, batch_df: DataFrame) -> DataFrame:
        """Materialise a micro-batch once and read it back in the job's session, which uses adaptive query execution."""
        return self.spark.read.schema(batch_df.schema).parquet(write_scratch(batch_df))

    def files(
        self, df: DataFrame, name: str, format: str = "parquet"
    ) -> DataStreamWriter:
        """Return a file sink writer that appends to subfolder `name`; its metadata log ensures exactly-once writes."""
        return df.writeStream.format(format).option("path", f"{self.folder}/{name}")


def write_stream_to_log(
    df: DataFrame,
    log: AppendLog,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that appends each transformed micro-batch to `log` by batch id, so replays are idempotent."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(log.spark):
            log.append(transform(batch_df), batch_id)

    return df.writeStream.foreachBatch(append_batch)
