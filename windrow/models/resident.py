"""Distributed training on multi-block training sets cached on the executors, with several passes per Spark job.

Blocks are assigned round-robin to cached partitions. In each pass, a learner is sent to the partitions of its training
set to compute partial sums, the sums are tree-aggregated, and the learner is updated. Only learners and sums are
shuffled, and the driver collects only a count. Per-row state that a learner reuses stays co-located with its rows. This
requires zipping a cached partition with its own successor, which RDDs support and DataFrames don't. Values that are
constant across passes, such as a forest's bootstrap sample, are computed once and cached with the blocks.

Partition state is checkpointed to shared storage every `spark.windrow.checkpointPasses` passes, and a lost executor's
partitions recover from that checkpoint. Shuffle files are cleaned up after each job, because the partial sums of a deep
forest are far larger than its training data.
"""

from __future__ import annotations

import pickle
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from windrow.models.learner import (
    Block,
    Learner,
    PartialSums,
    condensed,
    serialize_model,
    total,
)
from windrow.runtime import (
    checkpoint,
    get_checkpoint_interval,
    discard_checkpoint,
    estimate_iterative_partitions,
    materialise,
)

FAN_IN = 16

# Each pass's per-row state stays persisted until the job ends, so learners with such state run fewer passes per job.
PASSES_PER_JOB, CARRYING_PASSES_PER_JOB = 4, 2


class _CachedBlock(NamedTuple):
    """A block, pickled together with the first step at which each row is included."""

    set_key: tuple
    lane: int
    block: int
    rows: bytes


class _BlockState(NamedTuple):
    """A chunk of a block, pickled with the per-row state of the learner for one `step`."""

    set_key: tuple
    step: int
    rows: bytes
    seconds_to_prepare: float = 0.0


class _LearnerState(NamedTuple):
    """A pickled learner, or its model once `done`. `share` is this replica's index among its `n_shares` partitions."""

    set_key: tuple
    step: int
    home: int
    n_shares: int
    done: bool
    state: bytes
    share: int = 0


class _PartialSum(NamedTuple):
    """One pickled `item` of the partial sums from learner replica `share`, with its CPU time in `seconds`."""

    set_key: tuple
    step: int
    home: int
    item: int
    share: int
    seconds: float
    value: bytes


class DistributedTrainer:
    """Train learners on cached blocks. Call `advance` until it returns False, then `models`, and always call `release`.

    `blocks` has the columns `keys`, `block` and the pickled `rows`. `learners` has `keys`, `step`, `n_blocks`, the
    pickled `state` and the flags `has_large_sums`, `carries_rows` and `prepares_rows`. Both must come from materialised
    tables and have a `home` column, the partition where round-robin assignment of the training set's blocks starts.
    """

    def __init__(self, blocks: DataFrame, learners: DataFrame, keys: Sequence[str]):
        self._spark = blocks.sparkSession
        self._n_lanes = estimate_iterative_partitions(blocks)
        self._result = learners.selectExpr(*keys, "step", "state AS model").schema
        flag_exprs = (
            f"bool_or({flag})"
            for flag in ("has_large_sums", "carries_rows", "prepares_rows")
        )
        summary = learners.selectExpr("max(n_blocks)", *flag_exprs).first()
        max_blocks, self._has_large_sums, self._carries_rows, prepares_rows = summary
        self._most_shares = min(max_blocks or 1, self._n_lanes)

        set_key_expr = f"struct({', '.join(keys)})"
        blocks_rdd = _to_record_rdd(
            blocks.selectExpr(
                set_key_expr, f"home + block % {self._n_lanes}", "block", "rows"
            ),
            _CachedBlock,
        )
        n_replicas_expr = f"least(n_blocks, {self._n_lanes})"
        self._first_fits = _to_record_rdd(
            learners.selectExpr(
                set_key_expr, "step", "home", n_replicas_expr, "false", "state"
            ),
            _LearnerState,
        )
        partitioned_rdd = self._send(blocks_rdd, lambda block: block.lane, _sort_blocks)
        if prepares_rows:
            partitioned_rdd = (
                self._deal(self._first_fits)
                .union(partitioned_rdd)
                .mapPartitions(_prepare_partition, preservesPartitioning=True)
            )
        self.blocks = partitioned_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.n_passes = 0
        self.state: RDD | None = None
        self._saved: RDD | None = None
        self._saved_at = 0

    def advance(self) -> bool:
        """Run several passes as one Spark job and return whether any learner is still running."""
        n_passes = CARRYING_PASSES_PER_JOB if self._carries_rows else PASSES_PER_JOB
        stale_states = []
        replica_rdds = []
        for remaining_passes in reversed(range(n_passes)):
            stale_states.append(self.state)
            replica_rdds.append(
                self._deal(
                    self._first_fits if self.state is None else self._updated_fits()
                )
            )
            self.state = self._next_pass(replica_rdds[-1])
            if self._carries_rows or not remaining_passes:
                self.state.persist(StorageLevel.DISK_ONLY)
        self.n_passes += n_passes
        should_checkpoint = self.n_passes - self._saved_at >= get_checkpoint_interval(
            self._spark
        )
        if should_checkpoint:
            checkpoint(self._spark, self.state)
        try:
            n_running = self.state.filter(
                lambda record: isinstance(record, _LearnerState) and not record.done
            ).count()
            # Spark cleans up shuffles back to the nearest persisted state, so this must run before unpersisting.
            for replica_rdd in replica_rdds:
                replica_rdd.cleanShuffleDependencies(blocking=True)
        finally:
            for state in stale_states:
                if state is not None and state.is_cached:
                    state.unpersist()
        if should_checkpoint:
            self._discard_saved()
            self._saved, self._saved_at = self.state, self.n_passes
        return n_running > 0

    def models(self) -> DataFrame:
        """Return a materialised table with the `model` of each finished training set and `step`."""
        finished_rdd = self.state.filter(
            lambda record: isinstance(record, _LearnerState) and record.done
        )
        models_rdd = finished_rdd.map(lambda fit: (*fit.set_key, fit.step, fit.state))
        return materialise(self._spark.createDataFrame(models_rdd, self._result))

    def release(self) -> None:
        """Unpersist the cached RDDs and discard the checkpoint."""
        self.blocks.unpersist()
        if self.state is not None:
            self.state.unpersist()
        self._discard_saved()

    def _next_pass(self, replica_rdd: RDD) -> RDD:
        """Build the next pass's state. Relies on `union` merging co-partitioned RDDs per partition, in the given order."""
        combined_rdd = (
            replica_rdd.union(self.state)
            if self._carries_rows and self.state is not None
            else replica_rdd
        )
        return combined_rdd.union(self.blocks).mapPartitions(
            _compute_partition_sums, preservesPartitioning=True
        )

    def _deal(self, learners_rdd: RDD) -> RDD:
        """Replicate each running learner to every partition that holds blocks of its training set."""
        return self._send(
            learners_rdd.flatMap(_replicate_learner),
            lambda fit: fit.home + fit.share,
            iter,
        )

    def _updated_fits(self) -> RDD:
        messages = self.state.filter(lambda record: not isinstance(record, _BlockState))
        tree_width = self._most_shares
        while tree_width > FAN_IN:
            messages = self._send(messages, _reduce_partition_id, _combine_partial_sums)
            tree_width = -(-tree_width // FAN_IN)
        if self._has_large_sums:
            messages = self._send(
                messages,
                _reduce_partition_id,
                partial(_combine_partial_sums, finish=condensed),
            )
        return self._send(
            messages, lambda message: message.home + message.step, _update_learners
        )

    def _send(
        self,
        records: RDD,
        partition_key: Callable,
        process_partition: Callable[[Iterator], Iterable],
    ) -> RDD:
        """Repartition the records by `partition_key` and apply `process_partition` to each partition."""
        shuffled_rdd = records.keyBy(partition_key).partitionBy(self._n_lanes)
        return shuffled_rdd.mapPartitions(
            lambda pairs: process_partition(record for _, record in pairs),
            preservesPartitioning=True,
        )

    def _discard_saved(self) -> None:
        if self._saved is not None:
            discard_checkpoint(self._spark, self._saved)


def _to_record_rdd(df: DataFrame, record_type: type) -> RDD:
    return df.rdd.map(lambda row: record_type(tuple(row[0]), *row[1:]))


def _replicate_learner(fit: _LearnerState) -> Iterator[_LearnerState]:
    """Yield a learner's replicas. Only the first is updated; the others just compute partial sums."""
    yield fit
    if not fit.done and fit.n_shares > 1:
        state = pickle.dumps(pickle.loads(fit.state).for_measuring())
        yield from (
            fit._replace(share=replica_index, state=state)
            for replica_index in range(1, fit.n_shares)
        )


def _sort_blocks(blocks: Iterator[_CachedBlock]) -> list[_CachedBlock]:
    """Sort blocks deterministically so that sums don't depend on task completion order."""
    return sorted(blocks, key=lambda block: (repr(block.set_key), block.block))


def _prepare_partition(
    records: Iterator[_LearnerState | _CachedBlock],
) -> Iterator[_BlockState]:
    """Prepare each block with the learners of its training set. Learners must precede blocks in the partition."""
    learners: dict[tuple, dict[int, Learner]] = defaultdict(dict)
    for record in records:
        learners_by_step = learners[record.set_key]
        if isinstance(record, _LearnerState):
            learners_by_step[record.step] = pickle.loads(record.state)
            continue
        for step, rows in _rows_by_step(record, learners_by_step):
            start_time = time.thread_time()
            prepared = learners_by_step[step].prepare(rows)
            seconds = time.thread_time() - start_time
            yield _BlockState(record.set_key, step, pickle.dumps(prepared), seconds)


def _compute_partition_sums(
    records: Iterator,
) -> Iterator[_LearnerState | _BlockState | _PartialSum]:
    """Compute a partition's partial sums. Expects incoming learners, then the previous pass's state, then the blocks."""
    fits: dict[tuple, dict[int, _LearnerState]] = defaultdict(dict)
    processed_keys = set()
    for (record_type, set_key), group in groupby(
        records, lambda record: (type(record), record.set_key)
    ):
        if record_type is _LearnerState:
            for fit in group:
                fits[set_key].setdefault(fit.step, fit)
        elif record_type is not _PartialSum and set_key not in processed_keys:
            processed_keys.add(set_key)
            if running := {
                step: fit for step, fit in fits[set_key].items() if not fit.done
            }:
                yield from _compute_set_sums(running, group)
    yield from (
        fit
        for fits_by_step in fits.values()
        for fit in fits_by_step.values()
        if fit.share == 0
    )


def _compute_set_sums(
    fits: dict[int, _LearnerState], records: Iterator[_CachedBlock | _BlockState]
) -> Iterator[_BlockState | _PartialSum]:
    learners = {step: pickle.loads(fit.state) for step, fit in fits.items()}
    sums: dict[int, PartialSums] = {}
    seconds = dict.fromkeys(fits, 0.0)
    first_pass_steps = {
        step for step, learner in learners.items() if not learner.seconds
    }
    for record in records:
        if isinstance(record, _BlockState) and record.step in first_pass_steps:
            seconds[record.step] += record.seconds_to_prepare
        for step, rows in _rows_by_step(record, learners):
            start_time = time.thread_time()
            chunk_sums = learners[step].measure(rows)
            sums[step] = sums[step] + chunk_sums if step in sums else chunk_sums
            seconds[step] += time.thread_time() - start_time
            if learners[step].carried_rows:
                yield _BlockState(record.set_key, step, pickle.dumps(rows))
    for step, items in sums.items():
        fit, seconds_per_item = fits[step], seconds[step] / len(items)
        for item_index, value in enumerate(items):
            yield _PartialSum(
                fit.set_key,
                step,
                fit.home,
                item_index,
                fit.share,
                seconds_per_item,
                pickle.dumps(value),
            )


def _rows_by_step(
    record: _CachedBlock | _BlockState, learners: dict[int, Learner]
) -> Iterator[tuple[int, Block]]:
    if isinstance(record, _BlockState):
        if record.step in learners:
            yield record.step, pickle.loads(record.rows)
        return
    block, first_steps = pickle.loads(record.rows)
    for step, learner in learners.items():
        step_block = (
            block if first_steps.max() <= step else block.take(first_steps <= step)
        )
        yield from (
            (step, rows)
            for rows in step_block.chunks(learner.carried_rows or len(block.y))
        )


def _reduce_partition_id(message: _LearnerState | _PartialSum) -> int:
    offset = (
        0
        if isinstance(message, _LearnerState)
        else message.item + message.share // FAN_IN * FAN_IN
    )
    return message.home + message.step + offset


def _combine_partial_sums(
    messages: Iterator[_LearnerState | _PartialSum],
    finish: Callable = lambda value: value,
) -> Iterator[_LearnerState | _PartialSum]:
    """Sum each item over groups of `FAN_IN` consecutive replicas, in replica order. Learners pass through unchanged."""
    groups = defaultdict(list)
    for message in messages:
        if isinstance(message, _LearnerState):
            yield message
        else:
            groups[
                message.set_key,
                message.step,
                message.home,
                message.item,
                message.share // FAN_IN,
            ].append(message)
    for group_key, sums in groups.items():
        value = total(
            pickle.loads(part.value)
            for part in sorted(sums, key=lambda part: part.share)
        )
        start_time = time.thread_time()
        value = finish(value)
        yield _PartialSum(
            *group_key,
            sum(part.seconds for part in sums) + time.thread_time() - start_time,
            pickle.dumps(value),
        )


def _update_learners(
    messages: Iterator[_LearnerState | _PartialSum],
) -> Iterator[_LearnerState]:
    fits, sums = [], defaultdict(list)
    for message in _combine_partial_sums(messages, condensed):
        (
            fits
            if isinstance(message, _LearnerState)
            else sums[message.set_key, message.step]
        ).append(message)
    for fit in fits:
        if not fit.done:
            items = sorted(sums[fit.set_key, fit.step], key=lambda part: part.item)
            learner = pickle.loads(fit.state)
            totals = PartialSums(pickle.loads(part.value) for part in items)
            start_time = time.thread_time()
            learner.update(totals)
            learner.seconds += (
                sum(part.seconds for part in items) + time.thread_time() - start_time
            )
            state = (
                serialize_model(learner.model())
                if learner.done
                else pickle.dumps(learner)
            )
            fit = fit._replace(done=learner.done, state=state)
        yield fit
