"""Deterministic pseudo-random numbers derived from ids, so task retries and reruns produce the same values."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_uniforms(ids: np.ndarray, n_per_id: int, seed: int = 0) -> np.ndarray:
    """Return a matrix with `n_per_id` independent uniform samples in [0, 1) for each id."""
    streams = splitmix64(splitmix64(ids) + np.uint64(seed))[:, None] + np.arange(
        n_per_id, dtype=np.uint64
    )
    return (splitmix64(streams) >> np.uint64(11)) * 2.0**-53
