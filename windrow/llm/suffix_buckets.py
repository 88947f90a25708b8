"""Partition suffixes into buckets so that those with a common prefix are co-located without shuffling each one.

A suffix's bucket key is its minimiser (Roberts et al., 2004): the smallest hash among the fixed-length substrings
(anchors) in its first `prefix_length` symbols. Equal prefixes have the same minimiser. Adjacent suffixes usually share
it too, so they are processed as a single run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_CHUNK_SUFFIXES = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8


class SuffixRuns(NamedTuple):
    """Parallel arrays of each run's `text` index, `start` offset, number of `suffixes`, `bucket` and content `digest`.

    Consecutive identical runs, as in periodic text, are collapsed into one entry with the repeat count in `times`.
    """

    text: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    times: np.ndarray
    bucket: np.ndarray
    digest: np.ndarray


def compute_suffix_runs(
    symbols: np.ndarray, offsets: np.ndarray, prefix_length: int, n_anchors: int
) -> SuffixRuns:
    """Compute the suffix runs of concatenated texts. A text's runs are independent of the adjacent texts.

    Every suffix of at least `prefix_length` symbols belongs to one run. Its minimiser is chosen from its first
    `n_anchors` substrings; fewer anchors give longer substrings and finer-grained buckets.
    """
    results = [np.zeros((len(SuffixRuns._fields), 0), np.int64)]
    for start, stop in _chunks(offsets, len(symbols) - prefix_length + 1):
        chunk = symbols[start : stop + prefix_length - 1]
        hashes = _substring_hashes(chunk, prefix_length - n_anchors + 1)
        minimisers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            n_anchors,
        )
        is_run_start = np.concatenate(
            [[True], minimisers[1:] != minimisers[:-1], [True]]
        )
        text_offsets = offsets - start
        is_run_start[
            np.concatenate([text_offsets, text_offsets - prefix_length + 1]).clip(
                0, len(minimisers)
            )
        ] = True
        run_bounds = np.flatnonzero(is_run_start)
        text_ids = np.searchsorted(text_offsets, run_bounds[:-1], "right") - 1
        fits_in_text = run_bounds[:-1] + prefix_length <= text_offsets[text_ids + 1]
        text_ids = text_ids[fits_in_text]
        run_starts = run_bounds[:-1][fits_in_text]
        sizes = np.diff(run_bounds)[fits_in_text]

        spans = map(
            slice,
            run_starts.tolist(),
            (run_starts + sizes + prefix_length - 1).tolist(),
        )
        digests = np.array(
            [xxh3_64_intdigest(chunk[span]) for span in spans], np.uint64
        ).view(np.int64)
        runs = np.flatnonzero(
            np.diff(text_ids, prepend=-1) | np.diff(digests, prepend=0)
        )
        repeat_counts = np.diff(runs, append=len(text_ids))
        buckets = hashes[minimisers[run_starts[runs]] & _POSITION_MASK].view(np.int64)
        results.append(
            [
                text_ids[runs],
                (run_starts - text_offsets[text_ids])[runs],
                sizes[runs],
                repeat_counts,
                buckets,
                digests[runs],
            ]
        )
    return SuffixRuns(*np.hstack(results))


def _chunks(offsets: np.ndarray, n_suffixes: int) -> Iterator[tuple[int, int]]:
    """Yield suffix ranges that fit in the CPU cache, each covering several whole texts or part of a long one."""
    start = 0
    while start < n_suffixes:
        last_boundary = int(
            offsets[np.searchsorted(offsets, start + _CHUNK_SUFFIXES, "right") - 1]
        )
        stop = last_boundary if last_boundary > start else start + _CHUNK_SUFFIXES
        yield start, stop
        start = stop


def _substring_hashes(chunk: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` symbols by repeatedly combining the hashes of two overlapping halves."""
    current_length = _WORD_BYTES // chunk.itemsize
    hashes = (
        np.ndarray(
            len(chunk) - current_length + 1, "<u8", chunk, strides=chunk.itemsize
        )
        * _HASH_MULTIPLIER
    )
    while current_length < length:
        step = min(current_length, length - current_length)
        head = hashes[:-step]
        hashes = ((head ^ head >> 29) * _HASH_MULTIPLIER) + hashes[step:]
        hashes ^= hashes >> 32
        current_length += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
