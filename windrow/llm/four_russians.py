"""Exact inner products of integer vectors via lookup tables: the Method of Four Russians (Arlazarov et al., 1970).

A candidate is the sum of its bit planes, each weighted by a power of two, with a negative weight for the sign plane.
Eight dimensions of a plane are packed into a byte, so the anchor's inner product with those eight bits is one of 256
precomputed subset sums.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 8

# Number of candidates scored per chunk, sized to keep the looked-up sums in the CPU cache.
_CHUNK_SIZE = 256


def to_bit_planes(candidates: np.ndarray) -> np.ndarray:
    """Pack a matrix into two's complement bit planes, indexed by (plane, dimension group, candidate), sign plane first."""
    n_planes = (
        int(max(candidates.max(initial=0), ~candidates.min(initial=0))).bit_length() + 1
    )
    bits = (
        (candidates >> plane & 1).astype(np.uint8)
        for plane in reversed(range(n_planes))
    )
    return np.array([np.packbits(plane, axis=1, bitorder="little").T for plane in bits])


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Build tables indexed by (dimension group, byte, anchor), in the smallest dtype that fits a full plane's sum."""
    anchors = anchors.astype(np.int64)
    dtype = np.min_scalar_type(-int(np.abs(anchors).sum(1).max()) - 1)
    tables = np.zeros(
        (anchors.shape[1] // GROUP_SIZE, 1 << GROUP_SIZE, len(anchors)), dtype
    )
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + anchors.T[
            bit::GROUP_SIZE, None
        ].astype(dtype)
    return tables


def compute_inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return the inner product matrix, with one row per anchor in `tables` and one column per candidate in `planes`."""
    n_groups, n_byte_values, n_anchors = tables.shape
    entries = tables.reshape(-1, n_anchors)
    group_offsets = np.arange(n_groups)[:, None] * n_byte_values
    products = np.empty(
        (n_anchors, planes.shape[2]),
        np.int32 if 8 * tables.itemsize + len(planes) <= 32 else np.int64,
    )
    for start in range(0, planes.shape[2], _CHUNK_SIZE):
        chunk = planes[:, :, start : start + _CHUNK_SIZE] + group_offsets
        plane_sums = (
            entries.take(plane, axis=0).sum(0, dtype=tables.dtype) for plane in chunk
        )
        total = -next(plane_sums).astype(products.dtype)
        for plane_sum in plane_sums:
            total <<= 1
            total += plane_sum
        products[:, start : start + _CHUNK_SIZE] = total.T
    return products
