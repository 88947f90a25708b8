"""Tests for distributed training on cached blocks: single-task parity, job counts, and recovery from lost executor state."""

from __future__ import annotations

import pickle
import uuid

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.brute_force import to_pandas
from windrow import runtime
from windrow.models import resident, training
from windrow.models.algorithms import ALGORITHMS
from windrow.models.forest import RandomForestLearner
from windrow.models.learner import Block, DatasetProfile, deserialize_model, predict_all
from windrow.models.recipes import fit_preprocessors
from windrow.models.training import (
    LearnerFactory,
    create_trainer,
    split_blocks_for_parallelism,
    fit_distributed,
    fit_local,
    fit_models,
)
from windrow.operators.blocks import matrix
from windrow.operators.frames import derive
from windrow.runtime import (
    BLOCK_ROWS_KEY,
    CARRIED_PIECES_KEY,
    CHECKPOINT_PASSES_KEY,
    TASK_BYTES_KEY,
)
from windrow.sources import files


def create_examples_df(spark, n_rows: int, n_blocks: int) -> DataFrame:
    column_exprs = {
        "x": "array(1.4 * sin(id), 1.4 * cos(7.3 * id))",
        "y": "10 / (1 + exp(-4 * sin(id))) + sin(id * id) / 3",
    }
    return derive(
        spark.range(n_rows),
        wf="'large'",
        block=f"id % {n_blocks}",
        first_step="1",
        **column_exprs,
    )


def make_learner_factory(alg: str, grid: dict) -> LearnerFactory:
    learner_cls = ALGORITHMS[alg].learner
    candidates = ALGORITHMS[alg].candidates(grid)
    return lambda _key, profile: learner_cls(candidates, profile)


def assert_matches_single_task_fit(
    models_df: DataFrame, df: DataFrame, alg: str, grid: dict
) -> None:
    table = df.toArrow()
    actual_model = deserialize_model(models_df.first().model)
    expected_model = fit_local({}, table, make_learner_factory(alg, grid))
    actual, expected = (
        predict_all(ALGORITHMS[alg].learner, model, matrix(table))
        for model in (actual_model, expected_model)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-4)


@pytest.mark.parametrize(
    ("alg", "grid"),
    [("ANN", {"epochs": [12]}), ("SVM", {"kernel": ["rbf", "poly"], "C": [1, 20]})],
)
def test_training_runs_fewer_jobs_than_passes(spark, alg, grid):
    df = create_examples_df(spark, 900, 5)
    job_group = uuid.uuid4().hex
    trainer = create_trainer(df, ["wf"], make_learner_factory(alg, grid), n_steps=1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    while trainer.advance():
        pass
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= 0.6 * trainer.n_passes
    )
    assert trainer.state.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_matches_single_task_fit(trainer.models(), df, alg, grid)
    trainer.release()


def test_cluster_mode_balances_blocks_across_one_partition_per_core(spark, monkeypatch):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 3 * n_cores)
    runtime.ship_package(session)
    monkeypatch.setattr(
        runtime, "_is_local", lambda spark_session: spark_session is not session
    )
    df = derive(
        create_examples_df(session, 90, 3), wf=f"explode(sequence(1, {n_cores}))"
    )
    trainer = create_trainer(
        df, ["wf"], make_learner_factory("ANN", {"epochs": [1]}), n_steps=1
    )
    assert trainer.blocks.glom().map(len).collect() == [3] * n_cores
    trainer.release()


def test_only_first_replica_keeps_network_epoch_snapshots():
    x = np.random.default_rng(0).normal(size=(50, 2))
    block = Block(np.arange(50), x, x[:, 0] ** 2)
    network = make_learner_factory("ANN", {"epochs": range(1, 31)})(
        {}, DatasetProfile.of(block)
    )
    for _ in range(40):
        network.update(network.measure(block))
    primary, *replicas = resident._replicate_learner(
        resident._LearnerState(("large",), 1, 0, 3, False, pickle.dumps(network))
    )
    assert len(pickle.loads(primary.state).snapshots) == 20 and [
        replica.share for replica in replicas
    ] == [1, 2]
    for replica in replicas:
        assert len(replica.state) < len(primary.state) / 10
        np.testing.assert_equal(
            pickle.loads(replica.state).measure(block), network.measure(block)
        )


def test_groups_with_many_dual_variables_train_in_batches_and_match_single_task_fit(
    spark, configure
):
    configure(CARRIED_PIECES_KEY, 1)
    grid = {"kernel": ["linear"]}
    chunk_rows = 400 // spark.sparkContext.defaultParallelism
    base_factory = make_learner_factory("SVM", grid)
    df = derive(create_examples_df(spark, 800, 2), wf="string(id DIV 400)")

    def create_learner(key, profile):
        learner = base_factory(key, profile)
        learner.carried_rows = chunk_rows
        return learner

    _, learners_df = training._build_trainer_inputs(
        df, ["wf"], create_learner, n_steps=1
    )
    assert dict(learners_df.select("wf", "turn").collect()) == {"0": 0, "1": 1}
    models_df = fit_distributed(df, ["wf"], create_learner, n_steps=1)
    assert models_df.count() == 2
    for farm_filter in ("wf = '0'", "wf = '1'"):
        assert_matches_single_task_fit(
            models_df.where(farm_filter), df.where(farm_filter), "SVM", grid
        )


@pytest.mark.parametrize(
    ("alg", "grid"), [("RF", {"max_depth": [9]}), ("SVM", {"kernel": ["linear"]})]
)
def test_shuffle_files_are_removed_after_job(spark, alg, grid):
    trainer = create_trainer(
        create_examples_df(spark, 900, 3),
        ["wf"],
        make_learner_factory(alg, grid),
        n_steps=1,
    )
    assert trainer.advance()
    shuffle_prefixes = []
    dependencies = trainer.state._jrdd.rdd().dependencies()
    while dependencies.nonEmpty():
        if dependencies.head().getClass().getSimpleName() == "ShuffleDependency":
            shuffle_prefixes.append(f"/shuffle_{dependencies.head().shuffleId()}_")
        dependencies = dependencies.head().rdd().dependencies()
    files_on_disk = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString(" ")
    )
    assert len(shuffle_prefixes) >= trainer.n_passes
    assert not [prefix for prefix in shuffle_prefixes if prefix in files_on_disk]
    trainer.release()


def test_dual_variables_and_learners_are_recovered_from_checkpoint(spark, configure):
    configure(CHECKPOINT_PASSES_KEY, 4)
    df = create_examples_df(spark, 900, 3)
    grid = {"kernel": ["linear"], "C": [1, 20]}
    trainer = create_trainer(df, ["wf"], make_learner_factory("SVM", grid), n_steps=1)
    assert trainer.advance() and trainer.advance()
    checkpoint_path = trainer.state.getCheckpointFile()
    assert trainer.advance() and files.exists(spark, checkpoint_path)

    lineage = trainer.state.toDebugString().decode()
    assert (
        "ReliableCheckpointRDD" in lineage
        and lineage.count("PartitionerAwareUnionRDD") < 20
    )
    trainer.state.unpersist(blocking=True)
    while trainer.advance():
        pass
    assert_matches_single_task_fit(trainer.models(), df, "SVM", grid)
    trainer.release()
    assert not files.exists(spark, checkpoint_path)


def test_forest_bootstrap_sample_is_cached_with_blocks_and_recomputed_after_eviction(
    spark,
):
    df = create_examples_df(spark, 900, 3)
    grid = {"max_depth": [9], "max_features": [1, 2]}
    trainer = create_trainer(df, ["wf"], make_learner_factory("RF", grid), n_steps=1)
    assert trainer.advance()
    assert [
        list(pickle.loads(block.rows).memo) for block in trainer.blocks.collect()
    ] == [["sample"]] * 3

    trainer.blocks.unpersist(blocking=True)
    while trainer.advance():
        pass
    assert_matches_single_task_fit(trainer.models(), df, "RF", grid)
    trainer.release()


def test_splitting_blocks_uses_all_cores_without_changing_model(spark):
    n_cores = spark.sparkContext.defaultParallelism
    grid = {"kernel": ["linear"], "C": [1, 20]}
    two_block_df = create_examples_df(spark, 1200, 2)
    block_per_core_df = create_examples_df(spark, 1200, n_cores)
    block_sizes = dict(
        split_blocks_for_parallelism(two_block_df, ["wf"])
        .groupBy("block")
        .count()
        .collect()
    )
    assert (
        sorted(block_sizes) == list(range(n_cores))
        and sum(block_sizes.values()) == 1200
    )
    assert max(block_sizes.values()) < 1.2 * 1200 / n_cores
    assert split_blocks_for_parallelism(block_per_core_df, ["wf"]) is block_per_core_df
    assert_matches_single_task_fit(
        fit_distributed(
            two_block_df, ["wf"], make_learner_factory("SVM", grid), n_steps=1
        ),
        two_block_df,
        "SVM",
        grid,
    )


def test_tree_aggregation_over_many_partitions_matches_single_task_fit(
    spark, configure
):
    configure(TASK_BYTES_KEY, 2500)
    df = create_examples_df(spark, 1500, 40)
    grid = {"n_estimators": [3], "max_depth": [3]}
    trainer = create_trainer(df, ["wf"], make_learner_factory("RF", grid), n_steps=1)
    assert not trainer.advance() and trainer.state.getNumPartitions() > resident.FAN_IN
    assert_matches_single_task_fit(trainer.models(), df, "RF", grid)
    trainer.release()


@pytest.mark.parametrize(
    ("alg", "grid"),
    [("ANN", {"epochs": [5]}), ("MARS", {}), ("RF", {"max_depth": [5]})],
)
def test_reported_fit_time_is_comparable_for_single_and_multiple_blocks(
    spark, alg, grid
):
    df = create_examples_df(spark, 30_000, 3)
    multi_block_df = fit_distributed(
        df, ["wf"], make_learner_factory(alg, grid), n_steps=1
    )
    assert_matches_single_task_fit(multi_block_df, df, alg, grid)
    single_block_df = fit_models(
        df, ["wf"], make_learner_factory(alg, grid), most_rows=30_000
    )
    multi_block_seconds, single_block_seconds = (
        deserialize_model(models_df.first().model)[0]["seconds"]
        for models_df in (multi_block_df, single_block_df)
    )
    assert 1 / 8 < multi_block_seconds / single_block_seconds < 8


def test_timed_preprocessors_match_untimed_and_report_comparable_time_across_block_sizes(
    spark, configure
):
    df = derive(
        create_examples_df(spark, 20_000, 1),
        a="x[0] - 1",
        b="exp(x[1])",
        production="y",
    ).drop("block")
    untimed, single_block = (
        to_pandas(fit_preprocessors(df, ["wf"], ["a", "b"], timed=timed)).squeeze()
        for timed in (False, True)
    )
    configure(BLOCK_ROWS_KEY, 6000)
    multi_block = to_pandas(
        fit_preprocessors(df, ["wf"], ["a", "b"], timed=True)
    ).squeeze()
    for preprocessor in (single_block, multi_block):
        assert list(preprocessor.inputs) == [
            pytest.approx(transform) for transform in untimed.inputs
        ]
    assert 1 / 8 < multi_block.seconds / single_block.seconds < 8
