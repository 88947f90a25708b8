"""Maximum-entropy language model with hashed n-gram and skip-gram features and a hierarchical softmax.

A word's probability is factored as P(class) * P(word | class), and classes are nested until no softmax has more than
`width` outputs (Goodman, 2001). Each softmax uses its output frequencies as a baseline and adds one weight row per
feature, indexed by hashing the feature's context words together with the class (Mikolov et al., 2011).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from windrow.llm.batches import expand_ranges, sizes_to_offsets
from windrow.operators.hashing import splitmix64

# End-of-text symbol, also used to pad the context at the start of a text.
END_SYMBOL = 0

BATCH_TOKENS = 4096

# A weight row's learning rate is 1 / precision. Precision starts at the prior and grows linearly with the use count.
PRIOR_PRECISION, PRECISION_PER_USE = 8.0, 0.1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Logits are clipped to this magnitude so that their exponentials stay positive and finite in float32.
_MAX_LOGIT = 30.0

# Tasks track use counts as int32. Capping them is safe because the learning rate is negligible by this point.
_MAX_USE_COUNT = 1 << 30

_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class FeatureConfig:
    """Feature settings. Each of the `templates` lists context word distances; the weight table has 2 ** `bits` rows.

    The default templates are the bigram, the trigram and the 1-skip bigram.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    bits: int = 19
    width: int = 8

    def __post_init__(self):
        if (
            self.width < 2
            or self.width % 2
            or min(min(template, default=0) for template in self.templates) < 1
        ):
            raise ValueError(
                "width must be even, and every template must list distances from 1 on"
            )


class ClassHierarchy(NamedTuple):
    """Tree of frequency-based classes. `shares` holds each member's relative frequency within its class.

    The path to symbol s selects member `members[i]` of class `within[i]` for each i in `offsets[s]:offsets[s + 1]`.
    """

    shares: np.ndarray
    offsets: np.ndarray
    within: np.ndarray
    members: np.ndarray

    @classmethod
    def by_frequency(cls, counts: Sequence[int], width: int) -> ClassHierarchy:
        """Build a `width`-ary Huffman tree from symbol counts, so that frequent words get short paths."""
        n_padding = -(len(counts) - 1) % (width - 1)
        heap = sorted(
            (count, symbol) for symbol, count in enumerate([*counts, *[0] * n_padding])
        )
        n_leaves, classes = len(heap), []
        while len(heap) > 1:
            classes.append([heapq.heappop(heap) for _ in range(width)])
            heapq.heappush(
                heap,
                (sum(count for count, _ in classes[-1]), n_leaves + len(classes) - 1),
            )
        paths = {n_leaves + len(classes) - 1: []}
        for class_id in reversed(range(len(classes))):
            for position, (_, member) in enumerate(classes[class_id]):
                paths[member] = [*paths[n_leaves + class_id], class_id, position]
        member_counts = np.array(classes, float)[..., 0]
        steps = np.array(
            [step for symbol in range(len(counts)) for step in paths[symbol]], np.int32
        )
        offsets = sizes_to_offsets(
            [len(paths[symbol]) // 2 for symbol in range(len(counts))]
        )
        return cls(
            np.float32(member_counts / member_counts.sum(1, keepdims=True)),
            offsets,
            *steps.reshape(-1, 2).T.copy(),
        )


class WeightUpdate(NamedTuple):
    """Sparse weight update: row indices (`lines`), use counts (`uses`) and weight deltas (`changes`)."""

    lines: np.ndarray
    uses: np.ndarray
    changes: np.ndarray


class _SoftmaxBatch(NamedTuple):
    """Sparse batch holding each softmax's token index, class, flat target index and weight row index per feature."""

    token: np.ndarray
    within: np.ndarray
    chosen: np.ndarray
    lines: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """Model state: the `weights` and each row's training use count (`uses`). Their size is independent of the corpus.

    Texts are passed as one concatenated `symbols` array, with each text terminated by `END_SYMBOL`.
    """

    features: FeatureConfig
    classes: ClassHierarchy
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, counts: Sequence[int], features: FeatureConfig) -> MaxEnt:
        """Create a zero-weight model that predicts the unigram distribution of `counts` in every context."""
        weights = np.zeros((1 << features.bits, features.width), np.float16)
        return cls(
            features,
            ClassHierarchy.by_frequency(counts, features.width),
            weights,
            np.zeros(len(weights), np.float32),
        )

    def lifts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        lifts = [np.zeros(0)]
        for batch in self._batches(symbols):
            odds = _compute_odds(self._working_weights, batch)
            normalisers = np.einsum(
                "ij,ij->i", odds, self.classes.shares.take(batch.within, axis=0)
            )
            lifts.append(
                np.bincount(
                    batch.token, np.log10(odds.take(batch.chosen) / normalisers)
                )
            )
        return np.concatenate(lifts)

    def descend(self, symbols: np.ndarray) -> WeightUpdate:
        """Run one epoch of mini-batch SGD on the negative log-likelihood and return the update to this model."""
        weights = _cache_aligned_copy(self.weights)
        initial_uses = self.uses.clip(max=_MAX_USE_COUNT).astype(np.int32)
        uses = initial_uses.copy()
        damping = len(self.features.templates) / 4
        for batch in self._batches(symbols):
            gradient = _compute_odds(weights, batch)
            gradient *= self.classes.shares.take(batch.within, axis=0)
            gradient = _scale_rows(gradient, -1 / np.einsum("ij->i", gradient))
            gradient.ravel()[batch.chosen] += 1
            for row_ids in batch.lines:
                previous_uses = uses.take(row_ids)
                np.add.at(uses, row_ids, np.int32(1))
                batch_uses = (uses.take(row_ids) - previous_uses).astype(np.float32)
                # All features in a batch are updated at once, so lower the learning rate of rows that occur often in it.
                learning_rates = 1 / (
                    _compute_precision(previous_uses.astype(np.float32))
                    + damping * batch_uses
                )
                _scatter_add_rows(
                    weights,
                    row_ids,
                    _scale_rows(gradient, learning_rates),
                    np.flatnonzero(batch_uses > 1),
                )
        used_rows = np.flatnonzero(uses > initial_uses)
        return _make_compact_update(
            used_rows,
            (uses - initial_uses)[used_rows],
            weights[used_rows] - self.weights[used_rows],
        )

    def combine(self, updates: Sequence[WeightUpdate]) -> WeightUpdate:
        """Merge updates that were all computed from this model into a single update.

        A delta times its precision is a sum of gradients, which is additive across updates. In effect, deltas are
        summed for rarely used rows and averaged for frequently used ones.
        """
        row_ids = np.unique(np.concatenate([update.lines for update in updates]))
        uses = np.zeros(len(row_ids), np.float32)
        gradients = np.zeros((len(row_ids), self.features.width), np.float32)
        for update in updates:
            positions = np.searchsorted(row_ids, update.lines)
            uses[positions] += update.uses
            gradients[positions] += (
                update.changes
                * _compute_precision(self.uses[update.lines] + update.uses)[:, None]
            )
        return _make_compact_update(
            row_ids,
            uses,
            gradients / _compute_precision(self.uses[row_ids] + uses)[:, None],
        )

    def updated(self, updates: Sequence[WeightUpdate]) -> MaxEnt:
        """Return a new model with `updates` applied. The updates must cover disjoint weight rows."""
        weights = self.weights.copy()
        uses = self.uses.copy()
        for update in updates:
            weights[update.lines] += update.changes
            uses[update.lines] += update.uses
        return replace(self, weights=weights, uses=uses)

    @cached_property
    def _working_weights(self) -> np.ndarray:
        return _cache_aligned_copy(self.weights)

    def _batches(self, symbols: np.ndarray) -> Iterator[_SoftmaxBatch]:
        classes, features = self.classes, self.features
        context_size = max(map(max, features.templates))
        padded = np.concatenate(
            [np.full(context_size, END_SYMBOL, symbols.dtype), symbols]
        )
        class_hashes = self._top_bits(splitmix64(np.arange(len(classes.shares))))
        for start in range(0, len(symbols), BATCH_TOKENS):
            window = padded[start : start + context_size + BATCH_TOKENS].astype(np.intp)
            token_idx, steps = expand_ranges(
                classes.offsets.take(window[context_size:]),
                classes.offsets.take(window[context_size:] + 1),
            )
            class_ids = classes.within.take(steps)
            target_idx = np.arange(len(steps)) * features.width + classes.members.take(
                steps
            )
            contexts = self._context_hashes(window.view(np.uint64), context_size)
            yield _SoftmaxBatch(
                token_idx,
                class_ids,
                target_idx,
                contexts.take(token_idx, axis=1) ^ class_hashes.take(class_ids),
            )

    def _context_hashes(self, window: np.ndarray, context_size: int) -> np.ndarray:
        """Hash the contexts of `window[context_size:]`, one row per template. Contexts never cross text boundaries."""
        lagged = {1: window[context_size - 1 : -1]}
        for lag in range(2, context_size + 1):
            lagged[lag] = np.where(
                lagged[lag - 1] == END_SYMBOL,
                END_SYMBOL,
                window[context_size - lag : -lag],
            )
        hashes = np.repeat(
            splitmix64(np.arange(len(self.features.templates)))[:, None],
            len(window) - context_size,
            axis=1,
        )
        for row, template in zip(hashes, self.features.templates):
            for lag in template:
                row[:] = (row ^ row >> 29 ^ lagged[lag]) * _HASH_MULTIPLIER
        return self._top_bits(hashes)

    def _top_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.features.bits).view(np.intp)


def _compute_odds(weights: np.ndarray, batch: _SoftmaxBatch) -> np.ndarray:
    """Return the exponentiated logits, i.e. the factor by which the features scale each softmax output."""
    logits = weights.take(batch.lines[0], axis=0)
    for row_ids in batch.lines[1:]:
        logits += weights.take(row_ids, axis=0)
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _compute_precision(uses: np.ndarray) -> np.ndarray:
    return PRIOR_PRECISION + PRECISION_PER_USE * uses


def _cache_aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a float32 copy aligned to a cache line, so that reading a weight row costs only one cache miss."""
    buffer = np.empty(weights.size + _CACHE_LINE_BYTES, np.float32)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : weights.size
    ].reshape(weights.shape)
    aligned[:] = weights
    return aligned


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. Uses einsum because broadcasting is slow for rows this short."""
    return np.einsum("ij,i->ij", matrix, factors)


def _scatter_add_rows(
    weights: np.ndarray,
    row_ids: np.ndarray,
    deltas: np.ndarray,
    duplicate_idx: np.ndarray,
) -> None:
    """Add `deltas` to `weights[row_ids]` in place, overwriting `deltas`.

    Rows are written back whole, except at `duplicate_idx`, where repeated row ids need the slower `np.add.at`. That is
    only fast on flat arrays, and faster still when each pair of weights is viewed as one complex number.
    """
    n_pairs = weights.shape[1] // 2
    row_dtype = np.dtype((np.void, weights.strides[0]))
    flat_idx = np.repeat(row_ids.take(duplicate_idx) * n_pairs, n_pairs)
    flat_idx += np.tile(np.arange(n_pairs), len(duplicate_idx))
    np.add.at(
        weights.view(np.complex64).ravel(),
        flat_idx,
        deltas.take(duplicate_idx, axis=0).view(np.complex64).ravel(),
    )
    deltas.view(row_dtype).put(duplicate_idx, np.zeros(1, row_dtype))
    deltas += weights.take(row_ids, axis=0)
    weights.view(row_dtype).put(row_ids, deltas.view(row_dtype))


def _make_compact_update(
    row_ids: np.ndarray, uses: np.ndarray, deltas: np.ndarray
) -> WeightUpdate:
    return WeightUpdate(
        row_ids.astype(np.int32), uses.astype(np.float32), deltas.astype(np.float16)
    )
