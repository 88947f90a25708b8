"""Manifests: small versioned files that list a table's data directories so that writes commit atomically."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from windrow.sources import files


@dataclass(frozen=True)
class ManifestStore:
    """The JSON manifests of the table at `path`, versioned consecutively from 1."""

    spark: SparkSession
    path: str

    def has(self, version: int) -> bool:
        """Return whether `version` is published."""
        return files.exists(self.spark, self._file(version))

    def newest(self) -> int:
        """Return the latest version, or 0 if none exists. Uses exponential search to avoid a directory listing."""
        upper = 1
        while self.has(upper):
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda version: not self.has(version),
            )
            - 1
        )

    def read(self, version: int) -> Any:
        """Read and parse a published manifest."""
        return json.loads(files.read_bytes(self.spark, self._file(version)))

    def publish(self, version: int, content: Any) -> None:
        """Write the manifest to a temporary file and rename it, so readers never see a partial write."""
        temp_path = f"{self.path}/manifests/_draft-{uuid.uuid4().hex}"
        files.write_bytes(self.spark, temp_path, json.dumps(content).encode())
        files.rename(self.spark, temp_path, self._file(version))

    def _file(self, version: int) -> str:
        return f"{self.path}/manifests/{version}.json"


class Segment(NamedTuple):
    """A directory containing the compacted rows of `n_loads` loads."""

    folder: str
    n_loads: int


class Manifest(NamedTuple):
    """Log snapshot metadata: its version `number` (from 1), `segments` and the half-open load ranges `covered`.

    The defaults represent a log with no snapshot yet.
    """

    number: int = 0
    segments: tuple[Segment, ...] = ()
    covered: tuple[tuple[int, int], ...] = ()

    @classmethod
    def newest(cls, spark: SparkSession, log_path: str) -> Manifest:
        """Return the manifest of the latest published snapshot, or an empty manifest if there is none."""
        version = ManifestStore(spark, log_path).newest()
        return cls.read(spark, log_path, version) if version else cls()

    @classmethod
    def read(cls, spark: SparkSession, log_path: str, version: int) -> Manifest:
        """Read the manifest of a published snapshot."""
        content = ManifestStore(spark, log_path).read(version)
        segments = tuple(Segment(*segment) for segment in content["segments"])
        return cls(version, segments, tuple(map(tuple, content["covered"])))

    def publish(self, spark: SparkSession, log_path: str) -> None:
        """Commit the snapshot by publishing this manifest."""
        ManifestStore(spark, log_path).publish(self.number, self._asdict())

    def covers(self, load: int) -> bool:
        """Return whether the segments include the rows of `load`."""
        return any(start <= load < stop for start, stop in self.covered)

    def successor(self, segments: Iterable[Segment], loads: Iterable[int]) -> Manifest:
        """Build the next manifest version from `segments`, merging `loads` into the covered ranges."""
        ranges: list[tuple[int, int]] = []
        for start, stop in sorted(
            [*self.covered, *((load, load + 1) for load in loads)]
        ):
            ranges.append(
                (ranges.pop()[0] if ranges and ranges[-1][1] == start else start, stop)
            )
        return Manifest(self.number + 1, tuple(segments), tuple(ranges))
