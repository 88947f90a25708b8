"""Test that the hinge functions for all knots are computed once and reused at every step of a spline fit."""

from __future__ import annotations

from unittest import mock

import numpy as np

from tests.test_learners import fit, power_curve
from windrow.models import splines


def test_hinges_are_computed_once_for_all_steps():
    x, y = power_curve(777)
    with mock.patch.object(splines, "_hinges", wraps=splines._hinges) as hinges_spy:
        assert len(fit("MARS", {}, x, y)[0]["steps"]) > 2
    assert (
        sum(np.shares_memory(call.args[0], x) for call in hinges_spy.call_args_list)
        == 1
    )
