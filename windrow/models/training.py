"""Fit and apply many models in parallel, on training sets of any size.

All functions take examples: rows with an `id`, features `x` and target `y`, grouped into training sets by `keys`. A
learner runs the same iterations regardless of data size. For a multi-block set, Spark aggregates each iteration's
partial sums (see `resident`). A single-block set needs no aggregation, so it is fitted locally within one task.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.statistics import has_multiple_values
from windrow.models.input_quantiles import compute_edge_order_statistics
from windrow.models.learner import (
    N_BINS,
    Block,
    Learner,
    ModelPart,
    DatasetProfile,
    PartialSums,
    condensed,
    interpolate_bin_edges,
    deserialize_model,
    serialize_model,
)
from windrow.models.resident import DistributedTrainer
from windrow.operators.blocks import (
    Columns,
    map_blocks,
    map_rows,
    matrix,
    split_by_size,
    vector,
    assign_blocks,
)
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.ordering import running_totals
from windrow.runtime import (
    get_max_state_chunks,
    run_concurrently,
    materialise,
    estimate_task_count,
)

# Spark packs many blocks at once in memory that cannot spill to disk, so those blocks are kept smaller.
BLOCK_FILL_RATIO = 0.125

# Maximum number of splits per block when there are too few blocks to use all cores.
MAX_BLOCK_SPLITS = 16

LearnerFactory = Callable[[dict, DatasetProfile], Learner]
"""Creates the learner for the training set with the given key."""

ModelFunction = Callable[[dict, list[ModelPart], pa.Table], Iterable[Columns]]
"""Applies a group's model to a block of its rows."""


def fit_models(
    examples: DataFrame,
    keys: Sequence[str],
    learner_factory: LearnerFactory,
    most_rows: int | None = None,
) -> DataFrame:
    """Return one row per training set, with the `model` fitted on all its rows. See `split_by_size` for `most_rows`."""

    def fit_group(key: dict, rows: pa.Table) -> Iterator[Columns]:
        yield {"model": [serialize_model(fit_local(key, rows, learner_factory))]}

    groups = split_by_size(examples.select(*keys, "id", "x", "y"), keys, most_rows)
    local_models = groups.map_small(keys, fit_group, "model binary", waves=2)
    if groups.large is None:
        return local_models
    distributed_models = fit_distributed(
        derive(groups.large, first_step="1"), keys, learner_factory, n_steps=1
    )
    return local_models.unionByName(distributed_models.drop("step"))


def apply_models(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    func: ModelFunction,
    schema: str,
    variant_cols: Sequence[str] = (),
) -> DataFrame:
    """Call `func` on each block of a group's rows with each of the group's models, identified by `variant_cols`.

    The output columns are `keys`, `variant_cols` and `schema`. Rows are packed before the join, so each model is sent
    to Python once per block rather than once per row.
    """

    def apply_to_block(key: dict, row: dict) -> Iterable[Columns]:
        return func(
            key,
            deserialize_model(row["model"].as_py()),
            pa.Table.from_struct_array(row["rows"].values),
        )

    payload = ", ".join(name for name in rows.columns if name not in keys)
    blocked_df = assign_blocks(rows, keys, BLOCK_FILL_RATIO).repartition(
        estimate_task_count(rows), *keys, "block"
    )
    packed_df = aggregate_by(
        blocked_df, [*keys, "block"], rows=f"collect_list(struct({payload}))"
    )
    model_keys = [*keys, *variant_cols]
    return map_rows(
        attach(packed_df, models.select(*model_keys, "model"), keys),
        model_keys,
        apply_to_block,
        schema,
    )


def describe_models(
    models: DataFrame,
    keys: Sequence[str],
    describe: Callable[[ModelPart], Columns],
    schema: str,
) -> DataFrame:
    """Convert the arrays in each model's parts to rows, such as coefficients or feature importances."""
    return map_rows(
        models,
        keys,
        lambda _key, row: map(describe, deserialize_model(row["model"].as_py())),
        schema,
    )


def fit_local(
    key: dict, rows: pa.Table, learner_factory: LearnerFactory
) -> list[ModelPart]:
    """Fit a model in the current process on a single-block training set."""
    block = _to_block(rows.select(["id", "x", "y"]).sort_by("id"))
    learner = learner_factory(key, DatasetProfile.of(block))
    start_time = time.thread_time()
    while not learner.done:
        learner.update(PartialSums(map(condensed, learner.measure(block))))
    learner.seconds = time.thread_time() - start_time
    return learner.model()


def fit_distributed(
    blocked_df: DataFrame,
    keys: Sequence[str],
    learner_factory: LearnerFactory,
    n_steps: int,
) -> DataFrame:
    """Fit one `model` per training set and `step`, up to `n_steps`.

    Each row must have a `block` and is included from its `first_step` onwards. The models of all steps share the same
    blocks. Sets whose learners keep per-row state are fitted in sequential batches (`turn`), so executor disks hold
    the state of only a few sets at a time.
    """

    def fit_batch(batch_id: int) -> DataFrame:
        trainer = DistributedTrainer(
            blocks.filter(f"turn = {batch_id}"),
            learners.filter(f"turn = {batch_id}"),
            keys,
        )
        try:
            while trainer.advance():
                pass
            return trainer.models()
        finally:
            trainer.release()

    blocks, learners = _build_trainer_inputs(
        split_blocks_for_parallelism(blocked_df, keys), keys, learner_factory, n_steps
    )
    batch_ids = learners.selectExpr("array_sort(collect_set(turn))").first()[0]
    return reduce(DataFrame.unionByName, map(fit_batch, batch_ids or [0]))


def split_blocks_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split blocks further if cores would otherwise be idle. The largest block determines the duration of a pass."""
    n_blocks = df.select(*keys, "block").distinct().count()
    n_splits = min(
        df.sparkSession.sparkContext.defaultParallelism // max(n_blocks, 1),
        MAX_BLOCK_SPLITS,
    )
    return (
        derive(df, block=f"block * {n_splits} + pmod(xxhash64(id, block), {n_splits})")
        if n_splits > 1
        else df
    )


def create_trainer(
    blocked_df: DataFrame,
    keys: Sequence[str],
    learner_factory: LearnerFactory,
    n_steps: int,
) -> DistributedTrainer:
    """Pack the blocks and initialise the learners as in `fit_distributed`, with all training sets in one batch."""
    return DistributedTrainer(
        *_build_trainer_inputs(blocked_df, keys, learner_factory, n_steps), keys
    )


def _build_trainer_inputs(
    blocked_df: DataFrame,
    keys: Sequence[str],
    learner_factory: LearnerFactory,
    n_steps: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the block and learner DataFrames for `DistributedTrainer`, with each set's batch number (`turn`)."""

    def init_learner(key: dict, row: dict) -> Iterator[Columns]:
        n, order_stats, y_mean, y_scatter = (
            row[name].as_py() for name in ("n", "ranked", "y_mean", "y_scatter")
        )
        edges = interpolate_bin_edges(
            *np.reshape(order_stats, (-1, 2, N_BINS + 1)).transpose(1, 2, 0), n
        )
        learner = learner_factory(key, DatasetProfile(n, edges, y_mean, y_scatter))
        flags = {
            "has_large_sums": [learner.has_large_sums],
            "carries_rows": [learner.carried_rows is not None],
        }
        chunk_counts = {
            "n_pieces": [n // learner.carried_rows if learner.carried_rows else 0]
        }
        yield {
            "state": [pickle.dumps(learner)],
            **chunk_counts,
            **flags,
            "prepares_rows": [learner.prepares_rows],
        }

    def build_blocks_and_stats() -> tuple[DataFrame, DataFrame]:
        examples = blocked_df.select(*keys, "block", "id", "x", "y", "first_step")
        blocks = materialise(
            map_blocks(examples, [*keys, "block"], _pack_block, "rows binary", waves=2)
        )
        return blocks, compute_edge_order_statistics(blocks, keys, n_steps)

    def profile_targets() -> DataFrame:
        return materialise(_target_profiles(blocked_df, keys, n_steps))

    (packed_df, x_stats), y_stats = run_concurrently(
        blocked_df.sparkSession, build_blocks_and_stats, profile_targets
    )
    schema = "state binary, n_pieces bigint, has_large_sums boolean, carries_rows boolean, prepares_rows boolean"
    learners = materialise(
        map_rows(
            x_stats.join(y_stats, [*keys, "step"]),
            [*keys, "step", "n_blocks"],
            init_learner,
            schema,
        )
    )
    assignments = _assign_home_partitions(learners, keys)
    return assignments.attach(packed_df), assignments.attach(learners)


def _assign_home_partitions(learners: DataFrame, keys: Sequence[str]) -> LookupTable:
    """Assign each set the `home` partition after the previous set's last block, to balance blocks across partitions."""
    group_sizes = aggregate_by(
        learners, keys, n_blocks="max(n_blocks)", n_pieces="sum(n_pieces)", _fleet="0"
    )
    offsets = running_totals(group_sizes, ["_fleet"], keys, ["n_blocks", "n_pieces"])
    batch_expr = (
        f"n_pieces_before DIV {get_max_state_chunks(learners.sparkSession)} AS turn"
    )
    return LookupTable(
        offsets.selectExpr(*keys, "n_blocks_before AS home", batch_expr), keys
    )


def _target_profiles(
    examples: DataFrame, keys: Sequence[str], n_steps: int
) -> DataFrame:
    """Compute `n_blocks` and all `DatasetProfile` fields except the bin edges, per training set and step."""
    return aggregate_by(
        derive(examples, step=f"explode(sequence(first_step, {n_steps}))"),
        [*keys, "step"],
        n="count(*)",
        n_blocks="max(block) + 1",
        y_mean=f"IF({has_multiple_values('y')}, avg(y), min(y))",
        y_scatter=f"IF({has_multiple_values('y')}, var_pop(y) * count(*), 0D)",
    )


def _to_block(rows: pa.Table) -> Block:
    return Block(vector(rows, "id"), matrix(rows), vector(rows, "y"))


def _pack_block(_key: dict, rows: pa.Table) -> Iterator[Columns]:
    rows = rows.sort_by("id")
    yield {"rows": [pickle.dumps((_to_block(rows), vector(rows, "first_step")))]}
