"""Keyed tables for streaming upserts, whose cost is independent of the number of farms and of previous batches.

Farms are hashed into a fixed number of buckets. Rows are partitioned by bucket and period, and each load's manifest
lists the delta directories of every partition. A batch thus reads one manifest and a few deltas per affected partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.sources.manifests import ManifestStore
from windrow.sources.stores import create_empty_df, replace_table

FARM_BUCKETS = 16
FARM_BUCKET = f"int(pmod(xxhash64(wf), {FARM_BUCKETS}))"

# Maximum number of delta directories per partition.
MAX_DELTAS = 4

PartitionKey = tuple[int, int]
"""A (bucket, period) pair."""


class _Delta(NamedTuple):
    """The load number and row count of one write to a partition."""

    load: int
    n_rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with a `wf` column, unique on `keys`. `period` is an integer SQL expression.

    A key's farm and period must not change. Loads are numbered consecutively from 0, like streaming batch ids, and the
    table can be read as of any load. Publishing its manifest commits a load; a retry overwrites any partial output.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    period: str = "0"

    def has(self, load: int) -> bool:
        """Return whether `load` is committed."""
        return self._manifests.has(load + 1)

    def parts_of(self, df: DataFrame) -> dict[PartitionKey, int]:
        """Return the row count of `df` per (bucket, period) partition."""
        counts_df = aggregate_by(self._placed(df), ["bucket", "period"], n="count(*)")
        return {(bucket, period): n for bucket, period, n in counts_df.collect()}

    def upsert(self, df: DataFrame, load: int) -> None:
        """Upsert `df`, which must be materialised and have unique keys. No-op if `load` is already committed.

        A partition's new delta is compacted with earlier ones that aren't much larger, limiting deltas and rewrites.
        """
        if self.has(load):
            return
        layout, to_compact = self._layout(load - 1), {}
        for partition, n_rows in self.parts_of(df).items():
            deltas = layout.setdefault(partition, [])
            while deltas and (
                deltas[-1].n_rows <= 2 * n_rows or len(deltas) == MAX_DELTAS
            ):
                n_rows += deltas[-1].n_rows
                to_compact.setdefault(partition, []).append(deltas.pop())
            deltas.append(_Delta(load, n_rows))
        delta_df = df.selectExpr(*self._names, f"{load}L AS load")
        if to_compact:
            delta_df = self._newest(delta_df.union(self._scan(to_compact)))
        partitioned_df = self._placed(delta_df.drop("load")).hint(
            "rebalance", "bucket", "period"
        )
        replace_table(partitioned_df, f"{self.path}/load={load}", "bucket", "period")
        if to_compact:
            for partition, n_rows in self.parts_of(
                self._scan({key: layout[key][-1:] for key in to_compact})
            ).items():
                layout[partition][-1] = _Delta(load, n_rows)
        self._manifests.publish(load + 1, sorted(layout.items()))

    def read(
        self, load: int | None = None, partitions: Iterable[PartitionKey] | None = None
    ) -> DataFrame:
        """Read the table as of `load` (default: latest). If `partitions` is given, only those are listed and read."""
        layout = self._layout(self._manifests.newest() - 1 if load is None else load)
        selected = (
            layout
            if partitions is None
            else {key: layout[key] for key in partitions if key in layout}
        )
        single_delta_df = self._scan(
            {key: deltas for key, deltas in selected.items() if len(deltas) == 1}
        )
        multi_delta_df = self._scan(
            {key: deltas for key, deltas in selected.items() if len(deltas) > 1}
        )
        return single_delta_df.union(self._newest(multi_delta_df)).drop("load")

    def held_before(self, df: DataFrame, load: int) -> DataFrame:
        """Return the rows matching the keys in `df` as they were before `load`. `df` must be materialised."""
        return (
            self.read(load - 1, self.parts_of(df))
            .join(df, list(self.keys), "left_semi")
            .select(self._names)
        )

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, self.path)

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _layout(self, load: int) -> dict[PartitionKey, list[_Delta]]:
        entries = self._manifests.read(load + 1) if load >= 0 else []
        return {
            tuple(key): [_Delta(*delta) for delta in deltas] for key, deltas in entries
        }

    def _placed(self, df: DataFrame) -> DataFrame:
        return derive(df, bucket=FARM_BUCKET, period=self.period)

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self.keys, ["load DESC"])

    def _scan(self, layout: Mapping[PartitionKey, Sequence[_Delta]]) -> DataFrame:
        schema = f"{self.schema}, load bigint, bucket int, period int"
        paths = [
            f"{self.path}/load={delta.load}/bucket={bucket}/period={period}"
            for (bucket, period), deltas in layout.items()
            for delta in deltas
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        ).drop("bucket", "period")
