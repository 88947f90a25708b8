"""Interface for distributed training on datasets too large for a single Spark task.

A learner never sees the full dataset. It computes partial aggregates for one block of rows, Spark sums them across
blocks, and the learner uses the totals to perform one update. `training` repeats this until the learner is done.
"""

from __future__ import annotations

import io
import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

N_BINS = 64

# Approximate per-block limit on cached arrays that the learner would otherwise recompute in every iteration.
MAX_CACHE_BYTES = 16 << 20

Candidate = Mapping[str, object]
"""A complete set of hyperparameter values."""

ModelPart = dict[str, np.ndarray]
"""Fitted model arrays for a subset of candidates, whose indices are stored under `candidates`."""


class ArrayCache:
    """Caches iteration-invariant arrays up to `MAX_CACHE_BYTES`. Entries are never evicted, persisted or shuffled."""

    def __init__(self):
        self._arrays: dict[Hashable, np.ndarray] = {}
        self.n_bytes = 0

    def __reduce__(self):
        return ArrayCache, ()

    def get(
        self, key: Hashable, compute: Callable[..., np.ndarray], *args
    ) -> np.ndarray:
        """Return the cached array, or `compute(*args)` on a cache miss. Callers must not mutate the result."""
        if key in self._arrays:
            return self._arrays[key]
        array = compute(*args)
        if self.n_bytes + array.nbytes <= MAX_CACHE_BYTES:
            self._arrays[key] = array
            self.n_bytes += array.nbytes
        return array


@dataclass(frozen=True)
class Block:
    """A subset of one training set's rows, sorted by id.

    A learner may store per-row state in `memo` for its next iteration. Unless it sets `carried_rows`, it must not rely
    on that state, because a reloaded block contains only what `Learner.prepare` stored.
    """

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    memo: dict = field(default_factory=dict)
    reused: ArrayCache = field(default_factory=ArrayCache)

    def take(self, indices: slice | np.ndarray) -> Block:
        """Return a new block containing the selected rows."""
        return Block(self.ids[indices], self.x[indices], self.y[indices])

    def chunks(self, size: int) -> Iterator[Block]:
        """Split the block into chunks of up to `size` rows, so that intermediate arrays fit in the CPU cache."""
        return (
            self.take(slice(start, start + size))
            for start in range(0, len(self.y), size)
        )


class PartialSums(tuple):
    """A tuple of partial aggregates with element-wise addition."""

    def __add__(self, other: PartialSums) -> PartialSums:
        return PartialSums(map(operator.add, self, other))


def total(partials: Iterable):
    """Sum one or more partial aggregates."""
    return reduce(operator.add, partials)


def condensed(totals):
    """Finalise one aggregate for the learner. Large aggregates that reduce to a small result implement `condense`."""
    return totals.condense() if hasattr(totals, "condense") else totals


def bin_edge_ranks(n: int) -> np.ndarray:
    """Return the floor (row 0) and ceiling (row 1) ranks of the `DatasetProfile` bin edges among `n` sorted values."""
    scaled_ranks = np.arange(N_BINS + 1) * (n - 1)
    return np.array([scaled_ranks // N_BINS, -(-scaled_ranks // N_BINS)])


def interpolate_bin_edges(lower: np.ndarray, upper: np.ndarray, n: int) -> np.ndarray:
    """Linearly interpolate the `DatasetProfile` bin edges from the feature values at `bin_edge_ranks`."""
    return (
        lower
        + (upper - lower) * (np.arange(N_BINS + 1) * (n - 1) % N_BINS / N_BINS)[:, None]
    )


@dataclass(frozen=True)
class DatasetProfile:
    """Summary statistics of the full training set, passed to every learner before training.

    `edges` has one row for each of the `N_BINS` + 1 exact, evenly spaced feature quantiles, starting with the minimum.
    """

    n: int
    edges: np.ndarray
    y_mean: float
    y_scatter: float

    @classmethod
    def of(cls, block: Block) -> DatasetProfile:
        """Compute the profile of a dataset that fits in a single block."""
        edges = interpolate_bin_edges(
            *np.sort(block.x, axis=0)[bin_edge_ranks(len(block.y))], len(block.y)
        )
        mean = block.y[0] + (block.y - block.y[0]).mean()
        return cls(len(block.y), edges, mean, ((block.y - mean) ** 2).sum())

    @property
    def n_features(self) -> int:
        """The number of input features."""
        return self.edges.shape[1]

    @property
    def y_spread(self) -> float:
        """The target's standard deviation, or 1 if it is constant."""
        return float(np.sqrt(self.y_scatter / self.n)) or 1.0


class Learner(ABC):
    """Fits multiple candidates of one algorithm on one training set, sharing computation where possible."""

    has_large_sums = False
    """Whether each element of the partial sums should be aggregated and finalised in its own task."""

    carried_rows: int | None = None
    """If set, blocks are split into chunks of this many rows, each of which retains its `memo` across iterations."""

    prepares_rows = False
    """Whether executors should cache the blocks returned by `prepare`."""

    def __init__(self, candidates: Sequence[Candidate], profile: DatasetProfile):
        self.candidates = candidates
        self.profile = profile
        self.done = False
        self.seconds = 0.0

    def prepare(self, block: Block) -> Block:
        """Return the block with iteration-invariant values precomputed in its `memo`."""
        return block

    def for_measuring(self) -> Learner:
        """Return this learner, or a lightweight copy that omits state `measure` doesn't need."""
        return self

    @abstractmethod
    def measure(self, block: Block) -> PartialSums:
        """Compute one block's partial sums for the next update, as bounded-size elements that Spark sums separately."""

    @abstractmethod
    def update(self, totals: PartialSums) -> None:
        """Apply one update from the totals across all blocks, and set `done` after the final iteration."""

    @abstractmethod
    def parts(self) -> list[ModelPart]:
        """Return the fitted model parts."""

    @staticmethod
    @abstractmethod
    def predict(part: ModelPart, x: np.ndarray) -> np.ndarray:
        """Return predictions with one row per row of `x` and one column per candidate in `part`."""

    def sharing(
        self, key: Callable[[Candidate], Hashable]
    ) -> dict[Hashable, list[int]]:
        """Group candidate indices by `key`, which returns the values that must match for candidates to share a fit."""
        groups: dict[Hashable, list[int]] = {}
        for index, candidate in enumerate(self.candidates):
            groups.setdefault(key(candidate), []).append(index)
        return groups

    def model(self) -> list[ModelPart]:
        """Return the model parts, each with the training feature range, clipping flags and the fit's CPU `seconds`."""
        parts = self.parts()
        clip_mask = np.array(
            [candidate.get("clip_inputs", False) for candidate in self.candidates]
        )
        metadata = {
            "range": self.profile.edges[[0, -1]],
            "seconds": np.array(self.seconds),
        }
        return [
            {**part, **metadata, "clipped": clip_mask[part["candidates"]]}
            for part in parts
        ]


def predict_all(
    learner_cls: type[Learner], model: list[ModelPart], x: np.ndarray
) -> np.ndarray:
    """Return one column of predictions per candidate, in candidate order.

    For candidates with `clip_inputs`, features are clipped to their training range to prevent extrapolation.
    """
    predictions = np.empty(
        (len(x), sum(len(part["candidates"]) for part in model)), order="F"
    )
    for part in model:
        indices = part["candidates"]
        clip_mask = part["clipped"]
        if not clip_mask.all():
            predictions[:, indices] = learner_cls.predict(part, x)
        if clip_mask.any():
            predictions[:, indices[clip_mask]] = learner_cls.predict(
                part, np.clip(x, *part["range"])
            )[:, clip_mask]
    return predictions


def serialize_model(model: list[ModelPart]) -> bytes:
    """Encode a model as a NumPy archive of plain arrays, so that loading it cannot execute code."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **{
            f"{i}/{name}": array
            for i, part in enumerate(model)
            for name, array in part.items()
        },
    )
    return buffer.getvalue()


def deserialize_model(payload: bytes) -> list[ModelPart]:
    """Load a model from the bytes produced by `serialize_model`."""
    parts: dict[str, ModelPart] = {}
    with np.load(io.BytesIO(payload), allow_pickle=False) as archive:
        for key, array in archive.items():
            part_id, name = key.split("/")
            parts.setdefault(part_id, {})[name] = array
    return list(parts.values())
