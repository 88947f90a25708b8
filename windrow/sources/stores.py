"""Table storage: farm-partitioned tables that are overwritten on rerun, and append-only logs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.operators.frames import derive, top_n_per_group
from windrow.runtime import get_task_count
from windrow.sources import files
from windrow.sources.manifests import Manifest, Segment

ROWS_PER_FILE = 5_000_000

ExpandFn = Callable[[DataFrame], DataFrame]


def to_folder_name(expr: str) -> str:
    """Build SQL that maps arbitrary text to a portable directory name. Safe names are kept and others are hashed."""
    return rf"IF({expr} RLIKE r'\A[A-Za-z0-9][A-Za-z0-9_-]{{0,63}}\z', {expr}, concat('x.', sha1({expr})))"


def with_farm_partition(rows: DataFrame) -> DataFrame:
    """Add the partition column `farm`. `wf` stays in the data files, so farm names round-trip exactly."""
    return derive(rows, farm=to_folder_name("wf"))


def filter_by_farm(rows: DataFrame, farm: str | None) -> DataFrame:
    """Filter to one farm, or return all rows if `farm` is None."""
    return rows if farm is None else rows.filter(F.col("wf") == farm)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


@dataclass(frozen=True)
class FarmPartitionedTable:
    """A table partitioned by farm, then by the `subfolders` columns.

    `is_summary` marks tables whose row count per farm doesn't grow with the number of hourly records.
    """

    spark: SparkSession
    path: str
    schema: str
    subfolders: tuple[str, ...] = ()
    format: str = "parquet"
    compression: str | None = None
    is_summary: bool = False

    def replace(
        self, rows: DataFrame, farm: str | None = None, expand: ExpandFn | None = None
    ) -> None:
        """Overwrite the whole table with `rows`, or only one farm's partition if `farm` is given.

        `expand` is an optional transform that multiplies rows; it runs after the shuffle and must keep column `farm`.
        """
        partition_cols = (
            self.subfolders if farm is not None else ("farm", *self.subfolders)
        )
        writer = self._writer(filter_by_farm(rows, farm), partition_cols, expand)
        writer.option("partitionOverwriteMode", "static").save(self._folder(farm))

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite only the leaf partitions present in `rows` (dynamic partition overwrite)."""
        self._writer(rows, ("farm", *self.subfolders)).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path)

    def read(self, farm: str | None = None) -> DataFrame:
        """Read the table. If `farm` is given, only its partition is listed and read."""
        path = self._folder(farm)
        if farm is not None and self.exists() and not files.exists(self.spark, path):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.format).schema(
            f"{self.schema}, farm string"
        )
        df = (
            reader.options(basePath=self.path, **self._options())
            .load(path)
            .selectExpr(*_names(self.schema))
        )
        return files.restore_empty_farm_names(df) if self.format == "csv" else df

    def _writer(
        self, rows: DataFrame, folders: Sequence[str], expand: ExpandFn | None = None
    ) -> DataFrameWriter:
        """Build a writer, rebalancing to keep a small farm in one file and split a large one across tasks.

        Summary tables are repartitioned instead. Rebalancing would send all their partitions to one task, although
        their write cost depends on the number of directories rather than on data size.
        """
        columns = _names(self.schema)
        with_farm_df = with_farm_partition(rows)
        if self.is_summary:
            shuffled_df = with_farm_df.repartition(get_task_count(self.spark), "farm")
        else:
            shuffled_df = with_farm_df.hint("rebalance", "farm", *self.subfolders)
        output_df = (expand(shuffled_df) if expand else shuffled_df).selectExpr(
            *dict.fromkeys([*columns, *folders])
        )
        writer = output_df.write.format(self.format).options(
            maxRecordsPerFile=ROWS_PER_FILE, **self._options()
        )
        writer = (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )
        return writer.partitionBy(*folders).mode("overwrite")

    def _options(self) -> dict[str, str]:
        return (
            files.INTERNAL_CSV_OPTIONS
            if self.format == "csv"
            else files.PARQUET_OPTIONS
        )

    def _folder(self, farm: str | None) -> str:
        if farm is None:
            return self.path
        partition_value = self.spark.sql(
            f"SELECT {to_folder_name(':farm')}", args={"farm": farm}
        ).first()[0]
        return f"{self.path}/farm={partition_value}"


@dataclass(frozen=True)
class AppendLog:
    """An append-only Parquet table with one numbered, immutable directory per load.

    A load is committed once Spark writes its `_SUCCESS` marker. Readers therefore never see a partial load, and the
    next append overwrites an interrupted one. Concurrent writers are not supported.

    A snapshot compacts the existing loads and is committed once its manifest is published. Later loads go to a separate
    directory, so opening the log reads one manifest and lists only those loads. `append` takes a snapshot automatically
    after `snapshot_every` loads. Committed data is never deleted, so readers of earlier versions are unaffected.
    """

    spark: SparkSession
    path: str
    schema: str
    by_farm: bool = False
    snapshot_every: int = 32

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        manifest, recent_loads = self._open()
        return sorted(
            [
                *(
                    load
                    for load_range in manifest.covered
                    for load in range(*load_range)
                ),
                *recent_loads,
            ]
        )

    def has(self, load: int) -> bool:
        """Return whether `load` is committed."""
        manifest, recent_loads = self._open()
        return manifest.covers(load) or load in recent_loads

    def append(self, rows: DataFrame, load: int | None = None) -> None:
        """Append `rows` as a new load. Idempotent when given a `load` number, such as a streaming batch id."""
        manifest, recent_loads = self._open()
        if load is None:
            load = (
                max([-1, *(stop - 1 for _, stop in manifest.covered), *recent_loads])
                + 1
            )
        elif manifest.covers(load) or load in recent_loads:
            return
        self._write(
            rows.selectExpr(*_names(self.schema)),
            f"{self._folder_after(manifest)}/load={load}",
        )
        if len(recent_loads) + 1 >= self.snapshot_every:
            self.snapshot(whole=False)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self._with_load(*self._open()).drop("load")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Read the log deduplicated on `keys`, keeping the row from the latest load."""
        return top_n_per_group(
            self._with_load(*self._open()), keys, ["load DESC"]
        ).drop("load")

    def snapshot(self, whole: bool = True) -> int:
        """Write and publish a snapshot, and return its version."""
        staged_manifest = self.write_snapshot(whole)
        self.publish(staged_manifest)
        return staged_manifest.number

    def write_snapshot(self, whole: bool = True) -> Manifest:
        """Compact the log into one new segment, not yet visible to readers, and return its unpublished manifest.

        If `whole` is false, earlier segments with more loads than the new one are retained. Segment sizes then grow
        geometrically (size-tiered compaction), which keeps the segment count and write amplification low.
        """
        manifest, recent_loads = self._open()
        retained_segments = list(manifest.segments)
        n_loads = len(recent_loads)
        while retained_segments and (whole or retained_segments[-1].n_loads <= n_loads):
            n_loads += retained_segments.pop().n_loads
        segment = Segment(
            f"snapshots/{manifest.number + 1}-{uuid.uuid4().hex}", n_loads
        )
        df = self._with_load(
            manifest._replace(segments=manifest.segments[len(retained_segments) :]),
            recent_loads,
        )
        self._write(
            df if self.by_farm else df.hint("rebalance"),
            f"{self.path}/{segment.folder}",
        )
        return manifest.successor([*retained_segments, segment], recent_loads)

    def publish(self, staged_manifest: Manifest) -> None:
        """Commit a staged snapshot. Raise ValueError if the log has since changed, as the snapshot would hide loads."""
        manifest, recent_loads = self._open()
        if staged_manifest != manifest.successor(
            staged_manifest.segments, recent_loads
        ):
            raise ValueError(
                f"{self.path} has changed since snapshot {staged_manifest.number} was written"
            )
        staged_manifest.publish(self.spark, self.path)

    def read_snapshot(self, version: int) -> DataFrame:
        """Read the log as of the given snapshot version."""
        return self._with_load(Manifest.read(self.spark, self.path, version), []).drop(
            "load"
        )

    def _open(self) -> tuple[Manifest, list[int]]:
        """Return the latest manifest and the loads committed after it."""
        manifest = Manifest.newest(self.spark, self.path)
        markers = files.glob_paths(
            self.spark, f"{self._folder_after(manifest)}/load=*/_SUCCESS"
        )
        return manifest, [
            int(marker.split("/")[-2].removeprefix("load=")) for marker in markers
        ]

    def _folder_after(self, manifest: Manifest) -> str:
        return f"{self.path}/after/{manifest.number}" if manifest.number else self.path

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.by_farm:
            writer = (
                with_farm_partition(rows)
                .hint("rebalance", "farm")
                .write.partitionBy("farm")
            )
        else:
            writer = rows.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )

    def _with_load(self, manifest: Manifest, recent_loads: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, load bigint"
        base_path = self._folder_after(manifest)
        dfs = [
            self.spark.read.schema(schema).parquet(f"{self.path}/{segment.folder}")
            for segment in manifest.segments
        ]
        if load_paths := [f"{base_path}/load={load}" for load in recent_loads]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*load_paths)
            )
        if not dfs:
            return create_empty_df(self.spark, schema)
        return reduce(DataFrame.union, (df.selectExpr(*_names(schema)) for df in dfs))


def replace_table(
    rows: DataFrame, path: str, *folders: str, format: str = "parquet"
) -> None:
    """Overwrite a table that isn't partitioned by farm. `folders` are its partition columns, if any."""
    options = files.CSV_OPTIONS if format == "csv" else files.PARQUET_OPTIONS
    writer = rows.write.format(format).options(
        maxRecordsPerFile=ROWS_PER_FILE, **options
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(*folders).mode(
        "overwrite"
    ).save(path)


def _names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()
