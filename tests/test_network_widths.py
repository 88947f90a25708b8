"""Tests for jointly training neural networks of different widths on shared inputs."""

from __future__ import annotations

from unittest import mock

import numpy as np

from tests.test_learners import fit, power_curve
from windrow.models import network


def test_joint_training_reuses_batch_inputs_and_matches_separate_training():
    (x, y), widths = power_curve(333), [1, 6, 11]
    with mock.patch.object(network, "_inputs", wraps=network._inputs) as inputs_spy:
        joint_models = fit("ANN", {"n_neurons": widths, "epochs": [3]}, x, y)
    n_calls = sum(
        call.args[1] == joint_models[0]["input_scale"]
        for call in inputs_spy.call_args_list
    )
    assert n_calls == 3 * network.BATCHES_PER_EPOCH
    for width, joint_model in zip(widths, joint_models):
        (separate_model,) = fit("ANN", {"n_neurons": [width], "epochs": [3]}, x, y)
        np.testing.assert_array_equal(joint_model["weights"], separate_model["weights"])
