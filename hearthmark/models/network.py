"""Dense neural network regressors, trained data-parallel with federated averaging (McMahan and others, 2017).

Spark ML has a neural classifier but no regressor. Here each shard starts from the shared weights and runs Adam on its
own rows, and each Spark job ends by averaging the shards' weights and optimiser moments. The next job evaluates every
epoch's averaged network on all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.functions.batches import map_matrix_batches
from hearthmark.models.base import Model, Regressor
from hearthmark.models.shards import Shard, Shards, Sums
from hearthmark.schemas import SEED
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero (Kingma and Ba, 2015).
GRADIENT_DECAY = 0.9
SQUARE_DECAY = 0.999
ADAM_EPSILON = 1e-8

# Rows per forward-pass chunk, so that activations fit in the CPU cache regardless of shard size.
CACHE_BLOCK_ROWS = 1024

# NumPy's per-row overhead dominates the cost of adding a bias, so up to this many rows are reshaped into one.
JOINED_ROWS = 32


def _layer_views(weights: np.ndarray, layer_sizes: Sequence[int]) -> list[np.ndarray]:
    """Split a flat vector into one matrix view per layer, with the bias as the last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(layer_sizes)]
    parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _activations(
    x: np.ndarray, hidden_layers: Sequence[np.ndarray], multiply=np.dot
) -> list[np.ndarray]:
    """Return the input followed by the output of each ReLU layer."""
    activations = [x]
    rows_per_block = math.gcd(len(x), JOINED_ROWS)
    for layer in hidden_layers:
        biases = layer[-1:].repeat(rows_per_block, axis=0).ravel()
        outputs = multiply(activations[-1], layer[:-1]).reshape(-1, len(biases))
        outputs += biases
        np.maximum(outputs, np.zeros(outputs.shape, outputs.dtype), out=outputs)
        activations.append(outputs.reshape(-1, layer.shape[1]))
    return activations


def _forward(
    x: np.ndarray, layers: Sequence[np.ndarray], multiply=np.dot
) -> np.ndarray:
    return (
        multiply(_activations(x, layers[:-1], multiply)[-1], layers[-1][:-1])[:, 0]
        + layers[-1][-1]
    )


def _forward_in_chunks(x: np.ndarray, layers: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [
            _forward(chunk, layers)
            for chunk in np.split(x, range(CACHE_BLOCK_ROWS, len(x), CACHE_BLOCK_ROWS))
        ]
    )


class _BatchLayer:
    """Views of one layer's weights and gradient, plus a preallocated output buffer for a batch of size ``rows``."""

    def __init__(
        self, layer: np.ndarray, gradient: np.ndarray, rows: int, zeros: np.ndarray
    ):
        self.weights, self.bias = layer[:-1], layer[-1]
        self.weight_gradient = gradient[:-1]
        self.bias_gradient = gradient[-1]
        self._outputs = np.empty((rows, len(self.bias)), layer.dtype)
        self._biases = np.empty(
            (math.gcd(rows, JOINED_ROWS), len(self.bias)), layer.dtype
        )
        self._joined = self._outputs.reshape(-1, *self._biases.shape)
        self._zeros = zeros[: self._outputs.size].reshape(self._outputs.shape)

    def rectified(self, x: np.ndarray) -> np.ndarray:
        x.dot(self.weights, self._outputs)
        self._biases[:] = self.bias
        self._joined += self._biases
        return np.maximum(self._outputs, self._zeros, out=self._outputs)


class _GradientBuffers:
    """Reusable buffers for :func:`loss_gradient`. Allocating them per mini-batch would take up much of each step."""

    def __init__(self, layers: Sequence[np.ndarray], rows: int):
        layer_sizes = (len(layers[0]) - 1, *(layer.shape[1] for layer in layers))
        dtype = layers[0].dtype
        self.gradient = np.empty(sum(layer.size for layer in layers), dtype)
        self.ones = np.ones(rows, dtype)
        zeros = np.zeros(rows * max(layer_sizes), dtype)
        self.layers = [
            _BatchLayer(*pair, rows, zeros)
            for pair in zip(layers, _layer_views(self.gradient, layer_sizes))
        ]


def loss_gradient(
    x: np.ndarray,
    y: np.ndarray,
    layers: Sequence[np.ndarray],
    mask: np.ndarray | None,
    buffers: _GradientBuffers | None = None,
) -> np.ndarray:
    """Return the gradient of half the mean squared error. The dropout ``mask`` scales the last hidden layer's outputs.

    ``buffers`` for these ``layers`` can be reused for batches of one size; each call overwrites the previous result.
    """
    buffers = buffers or _GradientBuffers(layers, len(y))
    inputs, output_layer = [x], buffers.layers[-1]
    for layer in buffers.layers[:-1]:
        inputs.append(layer.rectified(inputs[-1]))
    if mask is not None:
        inputs[-1] = inputs[-1] * mask
    delta = (
        inputs[-1].dot(output_layer.weights) + output_layer.bias - y[:, None]
    ) / len(y)
    for layer in reversed(buffers.layers):
        layer_input = inputs.pop()
        layer_input.T.dot(delta, layer.weight_gradient)
        buffers.ones.dot(delta, layer.bias_gradient)
        if inputs:
            relu_mask = layer_input > 0
            # The activations are no longer needed, so reuse their buffer for the backpropagated gradient.
            delta = delta.dot(layer.weights.T, layer_input)
            delta *= (
                relu_mask * mask
                if layer is output_layer and mask is not None
                else relu_mask.view(np.uint8)
            )
    return buffers.gradient


@dataclass(frozen=True)
class NetworkModel(Model):
    """A fitted network with ReLU hidden layers and a linear output."""

    features: tuple[str, ...]
    hidden: tuple[int, ...]
    weights: np.ndarray

    SCHEMA = "features ARRAY<STRING>, hidden ARRAY<INT>, weights ARRAY<DOUBLE>"

    def predict(self, rows: DataFrame) -> DataFrame:
        layers = _layer_views(self.weights, (len(self.features), *self.hidden, 1))
        # Unlike BLAS, einsum rounds a row identically regardless of its position in the batch.
        predict_batch = partial(
            _forward, layers=layers, multiply=partial(np.einsum, "ri,io->ro")
        )
        return rows.withColumn(
            "prediction", map_matrix_batches(predict_batch, self.features)
        )

    def save(self, version: Version) -> None:
        row = (self.features, self.hidden, self.weights.tolist())
        version.write(model=create_small_df(version.spark, [row], self.SCHEMA))

    @classmethod
    def load(cls, version: Version) -> "NetworkModel":
        row = version.read("model", cls.SCHEMA).first()
        return cls(tuple(row.features), tuple(row.hidden), np.array(row.weights))


class EpochMetrics(NamedTuple):
    """The mean squared errors of the averaged network after ``epochs`` epochs."""

    epochs: int
    train_mse: float
    held_out_mse: float


@dataclass(frozen=True)
class NetworkRun:
    """The result of one fit: the best model, the ``epochs`` needed to reach it, and the metrics history."""

    model: NetworkModel
    epochs: int
    history: list[EpochMetrics]


@dataclass
class _TrainingState:
    """One fit's weights and Adam moments (the rows of ``state``), its unevaluated checkpoints and its best result."""

    state: np.ndarray
    unmeasured: np.ndarray
    best_weights: np.ndarray
    history: list[EpochMetrics]
    best_error: float = math.inf
    best_epochs: int = 0


@dataclass(frozen=True)
class DenseNetwork(Regressor):
    """Multilayer perceptron regressor with one hidden layer by default. ``dropout`` follows the last hidden layer.

    Training stops after ``max_epochs``, or ``patience`` epochs after the monitored error last fell by
    ``min_improvement`` times the label variance. The label is standardised for training and the output layer is
    rescaled afterwards. ``epochs_per_average`` above one saves Spark jobs but lets shards diverge between averages.
    """

    hidden: tuple[int, ...] = (100,)
    dropout: float = 0.0
    batch_size: int = 200
    learning_rate: float = 0.001
    max_epochs: int = 200
    patience: int = 10
    min_improvement: float = 1e-4
    seed: int = SEED
    epochs_per_average: int = 1

    def fit(self, train: DataFrame, features: Sequence[str]) -> NetworkModel:
        with Shards.for_one_fit(train, features) as shards:
            return self._train(shards, watch_held_out=False)[0].model

    def fit_folds(
        self, folded_df: DataFrame, features: Sequence[str]
    ) -> list[NetworkModel]:
        with Shards(folded_df, features) as shards:
            return [run.model for run in self._train(shards, watch_held_out=False)]

    def stop_early_on(
        self, train: DataFrame, validation: DataFrame, features: Sequence[str]
    ) -> NetworkRun:
        """Train with early stopping on the ``validation`` error instead of the ``train`` error."""
        with Shards.for_one_fit(train, features, validation) as shards:
            return self._train(shards, watch_held_out=bool(shards.held_out_rows[0]))[0]

    def _initial_weights(self, layer_sizes: Sequence[int]) -> np.ndarray:
        """Use He initialisation so that ReLU activations neither vanish nor explode (He and others, 2015)."""
        rng = np.random.default_rng(self.seed)
        layers = (
            np.append(rng.normal(0, math.sqrt(2 / i), i * o), np.full(o, 0.01))
            for i, o in pairwise(layer_sizes)
        )
        return np.concatenate(list(layers))

    def _train(self, shards: Shards, watch_held_out: bool) -> list[NetworkRun]:
        layer_sizes = (len(shards.features), *self.hidden, 1)
        row_counts = np.maximum(shards.train_rows, 1)
        means = shards.label_mean
        stds = shards.label_deviation
        steps_per_epoch = math.ceil(row_counts.max() / shards.count / self.batch_size)
        weights = self._initial_weights(layer_sizes)
        epochs_per_job = self.epochs_per_average
        train_shard = shards.shipped(partial(self._train_shard, layer_sizes))
        fits = [
            _TrainingState(np.outer([1, 0, 0], weights), weights[None], weights, [])
            for _ in range(shards.fits)
        ]

        for start_epoch in [
            *range(0, self.max_epochs, epochs_per_job),
            self.max_epochs,
        ]:
            active_fits = [
                (fit, progress)
                for fit, progress in enumerate(fits)
                if not self._is_finished(progress)
            ]
            if not active_fits:
                break
            fit_args = [
                (fit, p.state, p.unmeasured, means[fit], stds[fit] or 1.0)
                for fit, p in active_fits
            ]
            epochs = range(
                start_epoch, min(start_epoch + epochs_per_job, self.max_epochs)
            )
            results = shards.total(
                partial(train_shard, fit_args, epochs, start_epoch * steps_per_epoch)
            )
            for (fit, progress), state_sum, checkpoint_sums, squared_errors in zip(
                active_fits, *results
            ):
                errors = squared_errors / (
                    row_counts[fit],
                    max(shards.held_out_rows[fit], 1),
                )
                self._record(progress, errors, stds[fit] ** 2, watch_held_out)
                progress.state, progress.unmeasured = (
                    state_sum / row_counts[fit],
                    checkpoint_sums / row_counts[fit],
                )

        def build_run(progress: _TrainingState, mean: float, std: float) -> NetworkRun:
            best = progress.best_weights.copy()
            _layer_views(best, layer_sizes)[-1] *= std
            best[-1] += mean
            return NetworkRun(
                NetworkModel(shards.features, self.hidden, best),
                progress.best_epochs,
                progress.history,
            )

        return list(map(build_run, fits, means, stds))

    def _record(
        self,
        progress: _TrainingState,
        errors: np.ndarray,
        variance: float,
        watch_held_out: bool,
    ) -> None:
        """Record each pending epoch's errors in order and track the best weights, until early stopping triggers."""
        for weights, epoch_errors in zip(progress.unmeasured, errors):
            if self._is_finished(progress):
                break
            epochs = len(progress.history)
            progress.history.append(
                EpochMetrics(epochs, *(epoch_errors * variance).tolist())
            )
            if (
                monitored := epoch_errors[1 if watch_held_out else 0]
            ) < progress.best_error - self.min_improvement:
                progress.best_weights, progress.best_error, progress.best_epochs = (
                    weights,
                    monitored,
                    epochs,
                )

    def _is_finished(self, progress: _TrainingState) -> bool:
        return (
            bool(progress.history)
            and progress.history[-1].epochs - progress.best_epochs >= self.patience
        )

    def _train_shard(
        self,
        layer_sizes: Sequence[int],
        fit_args: Sequence[tuple],
        epochs: range,
        start_step: int,
        shard: Shard,
    ) -> Sums:
        """Train each fit on one shard.

        Returns, per fit, the new state and the per-epoch checkpoints, both multiplied by the training row count for
        weighted averaging, and the summed squared errors of the pending checkpoints.
        """
        states, checkpoints, errors = [], [], []
        for fit, state, pending, mean, std in fit_args:
            y, is_train = (shard.y - mean) / std, shard.fold != fit
            state = state.astype(shard.x.dtype)
            outputs = (
                _forward_in_chunks(shard.x, _layer_views(w, layer_sizes))
                for w in pending.astype(state.dtype)
            )
            errors.append(
                [np.bincount(~is_train, np.square(output - y), 2) for output in outputs]
            )
            rng = np.random.default_rng([self.seed, epochs.start, shard.number + 1])
            x, y = shard.x.compress(is_train, axis=0), y[is_train].astype(state.dtype)
            checkpoints.append(
                self._descend(state, layer_sizes, x, y, len(epochs), start_step, rng)
                * len(y)
            )
            states.append(state.astype(np.float64) * len(y))
        return [np.array(states), np.array(checkpoints), np.array(errors)]

    def _descend(
        self,
        state: np.ndarray,
        layer_sizes: Sequence[int],
        x: np.ndarray,
        y: np.ndarray,
        num_epochs: int,
        step: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run Adam over shuffled mini-batches, updating ``state`` in place. Returns the weights after each epoch."""
        weights, first_moment, second_moment = state
        layers = _layer_views(weights, layer_sizes)
        checkpoints = np.empty((num_epochs, len(weights)))
        get_buffers = cache(partial(_GradientBuffers, layers))
        # Convert the constants once; NumPy would otherwise convert the Python scalars on every step.
        one_minus_beta1, one_minus_beta2, epsilon = (
            np.array(value, state.dtype)
            for value in (1 - GRADIENT_DECAY, 1 - SQUARE_DECAY, ADAM_EPSILON)
        )
        for epoch in range(num_epochs):
            order = rng.permutation(len(y))
            shuffled_x = x.take(order, axis=0)
            shuffled_y = y.take(order)
            for start in range(0, len(y), self.batch_size):
                batch = slice(start, start + self.batch_size)
                mask = None
                step = step + 1
                labels = shuffled_y[batch]
                if self.dropout:
                    mask = (
                        rng.random((len(labels), layer_sizes[-2])) >= self.dropout
                    ) / x.dtype.type(1 - self.dropout)
                gradient = loss_gradient(
                    shuffled_x[batch], labels, layers, mask, get_buffers(len(labels))
                )
                first_moment += one_minus_beta1 * (gradient - first_moment)
                second_moment += one_minus_beta2 * (np.square(gradient) - second_moment)
                step_size = (
                    self.learning_rate
                    * math.sqrt(1 - SQUARE_DECAY**step)
                    / (1 - GRADIENT_DECAY**step)
                )
                weights -= step_size * first_moment / (np.sqrt(second_moment) + epsilon)
            checkpoints[epoch] = weights
        return checkpoints
