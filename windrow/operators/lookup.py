"""Skew-aware joins with lookup tables, such as farm statistics or fitted models."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from windrow.operators.frames import derive, aggregate_by
from windrow.runtime import get_broadcast_threshold, get_task_count, write_scratch
from windrow.sources import files

# Rows are counted per hash slot to keep the skew detection shuffle small regardless of key cardinality.
SLOTS_PER_TASK = 16

# Maximum Bloom filter size in 64-bit words. Each key sets two bits in a single word.
BLOOM_WORDS = 1 << 20
MAX_KEYS_PER_WORD = 32


class LookupTable:
    """A table with one or a few rows per key, materialised once so that its size can determine the join strategy.

    The table is broadcast if its uncompressed size is within `spark.windrow.broadcastBytes`. Otherwise it uses a
    sort-merge join, and any key (including null) with more than one task's share of the rows is salted in proportion
    to its row count. Set `grows` for a table that scales with the input: it is never broadcast, so a trial run has the
    same per-row cost as a large run.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str], grows: bool = False):
        spark = lookup_df.sparkSession
        path = write_scratch(lookup_df, files.PLAIN_PARQUET_OPTIONS)
        self.keys = list(keys)
        self.table = spark.read.schema(lookup_df.schema).parquet(path)
        self.is_small = not grows and files.get_size_in_bytes(
            spark, path
        ) <= get_broadcast_threshold(spark)

    def with_columns(self, **expressions: str) -> LookupTable:
        """Return a copy with additional columns, computed per key instead of per joined row.

        The columns should be small, since the table size is not measured again.
        """
        extended = copy.copy(self)
        extended.table = derive(self.table, **expressions)
        return extended

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to `df` using an inner or left join."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        n_tasks = get_task_count(df.sparkSession, waves=4)
        slot = F.pmod(self._key_hash(), SLOTS_PER_TASK * n_tasks)
        skewed_slots = _find_skewed_slots(df.select(slot.alias("_slot")), n_tasks)
        if not skewed_slots.num_rows:
            return df.join(self.table.hint("merge"), self.keys, how)

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            salt_counts_df = F.broadcast(
                input_df.sparkSession.createDataFrame(skewed_slots)
            )
            return derive(
                input_df.withColumn("_slot", slot).join(
                    salt_counts_df, "_slot", "left"
                ),
                _salt=salt_expr,
            ).drop("_slot", "_ways")

        atomic_fields = (
            field for field in df.schema if isinstance(field.dataType, AtomicType)
        )
        hash_columns = ", ".join(
            f"`{field.name}`"
            for field in atomic_fields
            if field.dataType != BinaryType()
        )
        # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable on task retry.
        salted_df = add_salt(
            df,
            f"IF(_ways IS NULL, 0, pmod(xxhash64(spark_partition_id(), {hash_columns}), _ways))",
        )
        replicated_df = add_salt(
            self.table, "explode(sequence(0L, coalesce(_ways, 1) - 1))"
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def annotate(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like `attach`, optimised for wide rows with unique keys, few of which match the lookup table.

        If the table isn't broadcast, a Bloom filter of its keys is broadcast so that rejected rows skip the shuffle.
        """
        if not self._bloom_words:
            return self.attach(df, how)
        joined_df = self.attach(self._by_bloom_filter(df, passing=True), how)
        if how == "inner":
            return joined_df
        return joined_df.unionByName(
            self._by_bloom_filter(df, passing=False), allowMissingColumns=True
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose key is in the lookup table, which must have distinct keys.

        The result may include false positives when a Bloom filter is used to avoid a shuffle.
        """
        return (
            self._by_bloom_filter(df, passing=True)
            if self._bloom_words
            else self.attach(df).select(df.columns)
        )

    @cached_property
    def _bloom_words(self) -> int:
        """The Bloom filter size in words, or 0 if the table is broadcast or its keys would saturate the filter."""
        n_keys = 0 if self.is_small else self.table.count()
        return (
            min(n_keys, BLOOM_WORDS) if n_keys <= BLOOM_WORDS * MAX_KEYS_PER_WORD else 0
        )

    def _by_bloom_filter(self, df: DataFrame, passing: bool) -> DataFrame:
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (52, 58)
        )

        def add_bloom_bits(input_df: DataFrame) -> DataFrame:
            hashed_df = input_df.withColumn("_hash", self._key_hash())
            return derive(
                hashed_df, _word=f"pmod(_hash, {self._bloom_words})", _bits=bitmask_expr
            ).drop("_hash")

        bloom_df = F.broadcast(
            aggregate_by(add_bloom_bits(self.table), ["_word"], _held="bit_or(_bits)")
        )
        joined_df = add_bloom_bits(df).join(bloom_df, "_word", "left")
        return joined_df.filter(f"((_held & _bits) <=> _bits) = {passing}").drop(
            "_word", "_bits", "_held"
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(key).try_cast(self.table.schema[key].dataType) for key in self.keys)
        )


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a single-use lookup table to `df`; see `LookupTable`."""
    return LookupTable(lookup_df, keys).attach(df, how)


def _find_skewed_slots(slots_df: DataFrame, n_tasks: int) -> pa.Table:
    """Return the hash slots with more than 1/`n_tasks` of the rows, and their salt counts (`_ways`).

    There are always fewer than `n_tasks` such slots, regardless of the data.
    """
    counts = aggregate_by(slots_df, ["_slot"], n="count(*)").toArrow()
    sizes = counts["n"].to_numpy()
    salt_counts = np.ceil(sizes / max(sizes.sum(), 1) * n_tasks).astype(np.int64)
    return pa.table({"_slot": counts["_slot"], "_ways": salt_counts}).filter(
        salt_counts > 1
    )
