"""A feed-forward ReLU regressor trained with stochastic gradient descent on squared error.

Each epoch reassigns rows to mini-batches by hashing their ids. Each step uses the gradient of one batch, summed across
all blocks, so the weights don't depend on how the dataset is partitioned.

The target is not standardised. To make one learning rate work for every farm, the initial weights are scaled up with
the target's standard deviation and the inputs are scaled down. Hidden-layer biases would not scale accordingly, so the
first layer gets a constant input instead. Only the output has a bias, which is initialised to the target mean.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from windrow.models.learner import (
    Block,
    Candidate,
    Learner,
    ModelPart,
    DatasetProfile,
    PartialSums,
)
from windrow.operators.hashing import hash_to_uniforms

SEED = 42

# Each batch costs a full pass over a large dataset, so use few batches and scale up the inputs to compensate.
BATCHES_PER_EPOCH = 2
INPUT_LENGTH = 6.0

CHUNK_ROWS = 512


class NeuralNetworkLearner(Learner):
    """Trains feed-forward networks. Candidates that differ only in `epochs` are snapshots of the same training run."""

    def __init__(self, candidates: Sequence[Candidate], profile: DatasetProfile):
        super().__init__(candidates, profile)
        self.groups = self.sharing(
            lambda c: (
                (profile.n_features + 1, *[c["n_neurons"]] * c["n_hidden"], 1),
                c["learning_rate"],
            )
        )
        self.wanted = {candidate["epochs"] for candidate in candidates}
        self.steps = 0
        self.weights = [_initial_weights(widths, profile) for widths, _ in self.groups]
        self.snapshots: dict[int, list[np.ndarray]] = {}

    def for_measuring(self) -> NeuralNetworkLearner:
        learner_copy = copy.copy(self)
        learner_copy.snapshots = {}
        return learner_copy

    def measure(self, block: Block) -> PartialSums:
        @cache
        def get_scaled_chunks(
            scale: float, dtype: type
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            """Return the batch as (scaled inputs, targets) chunks, cached for reuse by networks of equal depth."""
            return [
                (_inputs(chunk.x, scale).astype(dtype), chunk.y)
                for chunk in batch.chunks(CHUNK_ROWS)
            ]

        epoch, batch_id = divmod(self.steps, BATCHES_PER_EPOCH)
        batch_ids = (
            hash_to_uniforms(block.ids, 1, epoch)[:, 0] * BATCHES_PER_EPOCH
        ).astype(int)
        batch = block.take(np.flatnonzero(batch_ids == batch_id))
        gradients = [np.zeros_like(weights) for weights in self.weights]
        for (widths, _), weights, gradient in zip(self.groups, self.weights, gradients):
            # The dynamic range of the activations is std(y) ** depth, which fits in float32 for typical targets.
            dtype = (
                np.float32
                if abs(np.log10(self.profile.y_spread)) * len(widths) < 24
                else np.float64
            )
            layers = _layers(weights.astype(dtype), widths)
            layer_grads = _layers(gradient, widths)
            zeros = np.zeros((min(CHUNK_ROWS, len(batch.y)), widths[1]), dtype)
            for x, y in get_scaled_chunks(_input_scale(widths, self.profile), dtype):
                gradient[-1] += _accumulate_gradient(
                    layer_grads,
                    layers,
                    x,
                    (y - weights[-1]).astype(dtype),
                    zeros[: len(y)],
                )
        return PartialSums([PartialSums([len(batch.y), *gradients])])

    def update(self, totals: PartialSums) -> None:
        n_rows, *gradients = totals[0]
        for (_, learning_rate), weights, gradient in zip(
            self.groups, self.weights, gradients
        ):
            weights -= learning_rate / max(n_rows, 1) * gradient
        self.steps += 1
        epoch, batch_id = divmod(self.steps, BATCHES_PER_EPOCH)
        if not batch_id and epoch in self.wanted:
            self.snapshots[epoch] = [weights.copy() for weights in self.weights]
            self.done = epoch == max(self.wanted)

    def parts(self) -> list[ModelPart]:
        return [
            {
                "candidates": np.array(candidate_indices),
                "widths": np.array(widths),
                "weights": np.array(
                    [
                        self.snapshots[self.candidates[i]["epochs"]][group]
                        for i in candidate_indices
                    ]
                ),
                "input_scale": np.array(_input_scale(widths, self.profile)),
            }
            for group, ((widths, _), candidate_indices) in enumerate(
                self.groups.items()
            )
        ]

    @staticmethod
    def predict(part: ModelPart, x: np.ndarray) -> np.ndarray:
        inputs = _inputs(x, part["input_scale"])
        widths = part["widths"]
        return np.hstack(
            [
                _forward_pass(_layers(weights, widths), inputs)[-1] + weights[-1]
                for weights in part["weights"]
            ]
        )


def _input_scale(widths: Sequence[int], profile: DatasetProfile) -> float:
    """Return the input scale that cancels the std(y) factor in the weights of every layer except the last."""
    return profile.y_spread ** (2 - len(widths))


def _inputs(x: np.ndarray, scale: float) -> np.ndarray:
    """Rescale standardised features to a typical row norm of `INPUT_LENGTH`, append a 1, and multiply by `scale`."""
    inputs = np.full((len(x), x.shape[1] + 1), scale)
    inputs[:, :-1] *= x * (INPUT_LENGTH / np.sqrt(x.shape[1]))
    return inputs


def _initial_weights(widths: Sequence[int], profile: DatasetProfile) -> np.ndarray:
    """Return a flat array of Glorot uniform weights scaled by std(y), followed by the output bias.

    The constant input gets larger weights to spread the first layer's ReLU breakpoints across the input range.
    """
    rng = np.random.default_rng(SEED)
    y_std = np.sqrt(profile.y_scatter / profile.n)
    layers = [
        rng.uniform(-y_std, y_std, shape) * np.sqrt(6 / sum(shape))
        for shape in pairwise(widths)
    ]
    layers[0][-1] *= INPUT_LENGTH
    return np.concatenate([*map(np.ravel, layers), [profile.y_mean]])


def _layers(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Return each layer's weight matrix as a view into the flat array."""
    layers, start = [], 0
    for n_in, n_out in pairwise(widths):
        layers.append(weights[start : start + n_in * n_out].reshape(n_in, n_out))
        start += n_in * n_out
    return layers


def _forward_pass(
    layers: list[np.ndarray], x: np.ndarray, zeros: np.ndarray | int = 0
) -> list[np.ndarray]:
    """Return the input followed by each layer's activations.

    NumPy computes ReLU faster when `zeros` is an array shaped like the hidden activations rather than a scalar.
    """
    activations = [x]
    for weights in layers:
        output = activations[-1].dot(weights)
        activations.append(
            output
            if len(activations) == len(layers)
            else np.maximum(output, zeros, out=output)
        )
    return activations


def _accumulate_gradient(
    layer_grads: list[np.ndarray],
    layers: list[np.ndarray],
    x: np.ndarray,
    y: np.ndarray,
    zeros: np.ndarray,
) -> float:
    """Backpropagate the summed squared error into `layer_grads` (shaped like `layers`) and return the bias gradient.

    Each layer's delta overwrites its activations in place, so fewer arrays have to fit in the CPU cache.
    """
    *activations, output = _forward_pass(layers, x, zeros)
    delta = 2 * (output - y[:, None])
    bias_grad = delta.sum()
    for layer_grad, weights, activation in reversed(
        list(zip(layer_grads, layers, activations))
    ):
        layer_grad += activation.T.dot(delta)
        if activation is not x:
            is_active = activation > 0
            delta = delta.dot(weights.T, out=activation)
            delta *= is_active
    return bias_grad
