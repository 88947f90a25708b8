"""Tests that learners for a large training set receive exact quantiles, computed on the packed blocks."""

from __future__ import annotations

import pickle

import numpy as np

from tests.test_large_groups import count_scratch_rows
from tests.test_resident_fits import make_learner_factory
from windrow.models import training
from windrow.models.learner import Block, DatasetProfile
from windrow.operators.blocks import matrix, vector
from windrow.runtime import scratch_scope


def test_bin_edges_are_exact_at_every_step_without_materializing_a_row_per_value(spark):
    df = spark.range(3003).selectExpr(
        "id",
        "IF(id < 3000, 'large', 'tiny') AS wf",
        # The blocks have different distributions, there is no block 0, and the last one is added at a later step.
        "1 + id DIV 700 AS block",
        "IF(id BETWEEN 2800 AND 2999, 3, IF(id % 3 = 0, 1, 2)) AS first_step",
        "array(sin(id), double(id), double(id % 4), 7D) AS x",
        "cos(id) AS y",
    )
    with scratch_scope(spark):
        _, learners = training._build_trainer_inputs(
            df, ["wf"], make_learner_factory("RF", {}), n_steps=3
        )
        profiles = {
            (row.wf, row.step): pickle.loads(row.state).profile
            for row in learners.collect()
        }
        assert 0 < count_scratch_rows(spark) < 100
    assert sorted(profiles) == [
        (wf, step) for wf in ("large", "tiny") for step in (1, 2, 3)
    ]
    for (wf, step), profile in profiles.items():
        train = df.filter(f"wf = '{wf}' AND first_step <= {step}").toArrow()
        expected = DatasetProfile.of(
            Block(vector(train, "id"), matrix(train), vector(train, "y"))
        )
        assert profile.n == expected.n
        np.testing.assert_array_equal(profile.edges, expected.edges)
        np.testing.assert_allclose(
            profile.edges,
            np.quantile(matrix(train), np.linspace(0, 1, 65), axis=0),
            atol=1e-9,
        )
