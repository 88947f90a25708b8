"""Tests that arrays reused across training steps are computed once, cached in bounded memory, and not serialized with a block."""

from __future__ import annotations

import pickle
from unittest import mock

import numpy as np

from tests.test_learners import fit, power_curve
from windrow.models import support_vectors
from windrow.models.learner import MAX_CACHE_BYTES, Block


def test_kernel_features_are_cached_across_training_steps():
    x, y = power_curve(777)
    with mock.patch.object(
        support_vectors, "kernel_features", wraps=support_vectors.kernel_features
    ) as kernel_features_spy:
        fit("SVM", {"gamma": [0.1, 0.2]}, x, y)
    assert (
        sum(
            np.shares_memory(call.args[1], x)
            for call in kernel_features_spy.call_args_list
        )
        == 2
    )


def test_array_cache_is_bounded_and_not_serialized():
    block = Block(np.arange(5), *power_curve(5))
    for key in [*range(6), *range(6)]:
        assert (
            block.reused.get(key, np.full, MAX_CACHE_BYTES // 32, float(key))[0] == key
        )
    assert block.reused.n_bytes == MAX_CACHE_BYTES
    assert (
        len(pickle.dumps(block)) < 1000
        and pickle.loads(pickle.dumps(block)).reused.n_bytes == 0
    )
