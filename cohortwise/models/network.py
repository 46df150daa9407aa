"""Feed-forward networks, trained with Adam (Kingma and Ba 2015) on gradients that Spark sums over all shards.

Rows are assigned to mini-batches by their random draw, and each step reads its batch from every shard, so the result
matches single-machine training on the same batches. Multiple networks can be trained in the same pass over the data.
"""

from collections import ChainMap, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np

from cohortwise.models.examples import (
    Batch,
    Examples,
    ExampleSets,
    ExampleProvider,
    Vectors,
)
from cohortwise.models.losses import LOG_LOSS, Loss
from cohortwise.models.settings import NeuralNetwork
from cohortwise.operators.shards import PickledFunction, Shards, KeyedSums

# Minimum gain over the best validation accuracy for an epoch to count as an improvement.
MIN_IMPROVEMENT = 1e-4
# The penalty is l2 times half the sum of squared weights, per this many rows.
L2_NORMALIZATION_ROWS = 200
# Maximum total weights of the networks trained in one pass. A single larger network is trained on its own.
PASS_WEIGHTS = 1 << 23
_DECAYS, _EPSILON = (0.9, 0.999), 1e-8

# Maps each name to (activation with an optional ``out`` array, derivative in terms of the activation's output).
_ACTIVATIONS = {
    "relu": (lambda x, out=None: x.clip(0, np.inf, out=out), lambda output: output > 0),
    "tanh": (np.tanh, lambda output: 1 - output * output),
}

# ``Vectors`` arrays and targets for a batch's training rows and, in an epoch's first batch, for all validation rows.
_BatchRows = tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...] | None]


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network whose single output unit gives the log-odds.

    ``sizes`` holds the input width and each layer's unit count. ``parameters`` holds each layer's weights, ordered by
    input, followed by its biases. ``valid_accuracy`` is the validation accuracy after each epoch of the training run
    from which these weights were selected as the best.
    """

    sizes: Sequence[int]
    activation: str
    parameters: np.ndarray
    valid_accuracy: Sequence[float] = ()

    def __post_init__(self):
        if self.activation not in _ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; choose one of {tuple(_ACTIVATIONS)}."
            )
        object.__setattr__(self, "parameters", np.asarray(self.parameters))

    def layers(
        self, flat: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights and biases as views of the parameters, or of an array with the same layout."""
        flat = self.parameters if flat is None else flat
        layers = []
        for n_inputs, n_units in pairwise(self.sizes):
            layer = flat[: (n_inputs + 1) * n_units].reshape(-1, n_units)
            flat = flat[(n_inputs + 1) * n_units :]
            layers.append((layer[:-1], layer[-1]))
        return layers

    def log_odds(
        self, features: np.ndarray, columns: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return each row's log-odds. ``features`` may hold only the given ``columns`` if all others are 0."""
        return self._signals(features, columns)[-1][:, 0]

    def margins(self, vectors: Vectors) -> np.ndarray:
        return np.concatenate(
            [
                self.log_odds(matrix, columns)
                for _, columns, matrix in vectors.short_pieces()
            ]
        )

    def first_sums(self, features: np.ndarray) -> np.ndarray:
        """Return first-layer pre-activations by unit and row. Changing one input shifts them along its weights."""
        weights, biases = self.layers()[0]
        return weights.T @ features.T + biases[:, None]

    def log_odds_from(self, first_preactivations: np.ndarray) -> np.ndarray:
        preactivations = first_preactivations
        for weights, biases in self.layers()[1:]:
            preactivations = weights.T @ _ACTIVATIONS[self.activation][0](
                preactivations
            )
            preactivations += biases[:, None]
        return preactivations[0]

    def swept(
        self, features: np.ndarray, feature_index: int, grid: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds by grid value and row, with one feature set to each grid value in turn."""
        weights = self.layers()[0][0][feature_index, :, None]
        baseline = self.first_sums(
            np.where(np.arange(features.shape[1]) == feature_index, 0, features)
        )
        return np.array(
            [self.log_odds_from(baseline + weights * value) for value in grid]
        )

    def gradient(self, examples: Examples, loss: Loss = LOG_LOSS) -> np.ndarray:
        """Compute the gradient of the summed loss by backpropagation, in the precision of the parameters."""
        return _compute_gradients([self], examples.features, examples.targets, loss)[0]

    def add_gradient(
        self,
        total: np.ndarray,
        matrix: np.ndarray,
        columns: np.ndarray,
        targets: np.ndarray,
        loss: Loss,
    ) -> None:
        """Accumulate the gradient of the rows in ``matrix``, which holds the given ``columns``, into ``total``."""
        layers = self.layers()
        derivative = _ACTIVATIONS[self.activation][1]
        *inputs, outputs = self._signals(matrix, columns)
        errors = -loss.derivatives(outputs.astype(float), targets[:, None])[0].astype(
            total.dtype
        )
        for layer_no, (weight_grads, bias_grads) in reversed(
            list(enumerate(self.layers(total)))
        ):
            layer_input = inputs.pop()
            weight_grads[slice(None) if layer_no else columns] += layer_input.T @ errors
            bias_grads += errors.sum(axis=0)
            if layer_no:
                activation_grads = derivative(layer_input)
                # Reuse the input buffer, which is no longer needed and is still in the CPU cache.
                errors = np.dot(errors, layers[layer_no][0].T, out=layer_input)
                errors *= activation_grads

    def _signals(
        self, inputs: np.ndarray, columns: np.ndarray | slice
    ) -> list[np.ndarray]:
        """Run a forward pass on the given feature ``columns``, returning the inputs and every layer's output."""
        activations = [inputs]
        activate = _ACTIVATIONS[self.activation][0]
        for layer_no, (weights, biases) in enumerate(self.layers()):
            preactivations = (
                activate(activations[-1], out=activations[-1]) @ weights
                if layer_no
                else inputs @ weights[columns]
            )
            preactivations += biases
            activations.append(preactivations)
        return activations


def train_networks(
    sets: ExampleSets,
    models: Sequence[tuple[int, NeuralNetwork]],
    loss: Loss = LOG_LOSS,
) -> Iterator[tuple[int, Network]]:
    """Train a network for each ``(fit, settings)``, yielding its index and the network as it finishes.

    Held-out (``is_spare``) rows are used only for validation. Weights and gradients are transferred in every pass, so
    networks that would exceed ``PASS_WEIGHTS`` are queued until others finish. Each batch is prepared once and cached
    separately, so a step reads only the rows it trains on.
    """
    weight_counts = [
        (sets.widths[fit] + config.second_units) * config.first_units
        for fit, config in models
    ]
    gradient_fn = PickledFunction(_compute_block_gradients, loss)
    pending = deque(range(len(models)))
    active: dict[int, _TrainingState] = {}
    batch_cache: dict[Batch, Shards] = {}

    def aggregate_batch(batch: Batch, model_nos: Sequence[int]) -> dict:
        if batch not in batch_cache:
            fits = {fit for fit, config in models if config.batches == batch[1]}
            batch_cache[batch] = (
                sets.shards.map(partial(_load_batch_rows, fits, batch))
                .packed()
                .cached()
            )
        networks = {
            model_no: (models[model_no][0], vars(active[model_no].network))
            for model_no in model_nos
        }
        return batch_cache[batch].sum(
            gradient_fn.given(networks),
            n_bytes=4 * sum(weight_counts[model_no] for model_no in model_nos),
        )

    try:
        while active or pending:
            while pending and (
                not active
                or sum(weight_counts[model_no] for model_no in (*active, pending[0]))
                <= PASS_WEIGHTS
            ):
                fit, settings = models[pending[0]]
                active[pending.popleft()] = _TrainingState(
                    settings, sets.widths[fit], sets.seed
                )
            models_by_batch: dict[Batch, list[int]] = {}
            for model_no, state in active.items():
                models_by_batch.setdefault(
                    (state.batch_no, state.settings.batches), []
                ).append(model_no)
            sums = ChainMap(
                *map(aggregate_batch, models_by_batch, models_by_batch.values())
            )
            for model_no, state in list(active.items()):
                if (
                    state.n_steps
                    and not state.batch_no
                    and state.end_epoch(*sums[model_no, "validation"].tolist())
                ):
                    yield model_no, active.pop(model_no).best()
                else:
                    state.step(
                        sums[model_no, "gradient"] / max(int(sums[model_no, "rows"]), 1)
                    )
    finally:
        for cached_batch in batch_cache.values():
            cached_batch.uncache()


def _load_batch_rows(
    fits: Iterable[int], batch: Batch, examples_of: ExampleProvider
) -> dict[int, _BatchRows]:
    rows_by_fit = {}
    for fit in fits:
        batch_rows = examples_of(fit, batch=batch)
        all_rows = None if batch[0] else examples_of(fit)
        (dense, positions, values), _, targets, *_ = batch_rows.take(
            np.flatnonzero(~batch_rows.is_spare)
        )
        positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
        validation = all_rows and all_rows.take(np.flatnonzero(all_rows.is_spare))
        rows_by_fit[fit] = (
            dense.astype(np.float32),
            positions,
            values,
            targets,
        ), validation and (*validation.features, validation.targets)
    return rows_by_fit


def _compute_block_gradients(
    loss: Loss,
    networks: Mapping[int, tuple[int, dict]],
    block: Mapping[int, _BatchRows],
) -> KeyedSums:
    """Yield gradients and row counts. An epoch's first step also validates the previous epoch's final weights."""
    networks_by_fit: dict[int, dict[int, Network]] = {}
    for model_no, (fit, fields) in networks.items():
        networks_by_fit.setdefault(fit, {})[model_no] = Network(**fields)
    for fit, fit_networks in networks_by_fit.items():
        (*vectors, targets), validation = block[fit]
        for model_no, gradient in zip(
            fit_networks,
            _compute_gradients(
                list(fit_networks.values()), Vectors(*vectors), targets, loss
            ),
        ):
            yield (model_no, "gradient"), gradient
            yield (model_no, "rows"), len(targets)
        if validation:
            *vectors, targets = validation
            for rows, columns, matrix in Vectors(*vectors).short_pieces():
                for model_no, network in fit_networks.items():
                    n_correct = (
                        (network.log_odds(matrix, columns) >= 0) == targets[rows]
                    ).sum()
                    yield (model_no, "validation"), np.array([n_correct, len(matrix)])


def _compute_gradients(
    networks: Sequence[Network], vectors: Vectors, targets: np.ndarray, loss: Loss
) -> list[np.ndarray]:
    """Compute each network's gradient, densifying each chunk of rows only once. The networks must share a dtype."""
    totals = [np.zeros_like(network.parameters) for network in networks]
    for rows, columns, matrix in vectors.short_pieces():
        matrix = matrix.astype(totals[0].dtype)
        for network, total in zip(networks, totals):
            network.add_gradient(total, matrix, columns, targets[rows], loss)
    return totals


class _TrainingState:
    """One network's single-precision weights, Adam moment estimates and early-stopping state."""

    def __init__(self, settings: NeuralNetwork, width: int, seed: int):
        sizes = [width, settings.first_units, settings.second_units, 1]
        rng = np.random.default_rng(seed)
        # Glorot uniform initialisation (Glorot and Bengio 2010).
        layers = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) * np.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(sizes)
        ]
        self.settings, self.n_steps = settings, 0
        self.network = self._best = Network(
            sizes, settings.activation, np.concatenate(layers, dtype=np.float32)
        )
        self._penalties, *self._averages = np.zeros(
            (3, len(self.network.parameters)), np.float32
        )
        for weights, _ in self.network.layers(self._penalties):
            weights[:] = settings.l2 / L2_NORMALIZATION_ROWS
        self._accuracies: list[float] = []
        self._n_idle = 0

    @property
    def batch_no(self) -> int:
        return self.n_steps % self.settings.batches

    def step(self, mean_gradient: np.ndarray) -> None:
        self.n_steps += 1
        gradient = mean_gradient + self._penalties * self.network.parameters
        for moment, decay, latest in zip(
            self._averages, _DECAYS, (gradient, gradient * gradient)
        ):
            moment += (1 - decay) * (latest - moment)
        mean, mean_square = (
            moment / (1 - decay**self.n_steps)
            for moment, decay in zip(self._averages, _DECAYS)
        )
        update = self.settings.learning_rate * mean / (np.sqrt(mean_square) + _EPSILON)
        self.network = replace(
            self.network, parameters=self.network.parameters - update
        )

    def end_epoch(self, n_correct: int, n_validation: int) -> bool:
        """Record the validation accuracy of the current weights and return whether to stop training."""
        accuracy = n_correct / max(n_validation, 1)
        best_accuracy = max(self._accuracies, default=-1.0)
        self._accuracies.append(accuracy)
        self._n_idle = (
            self._n_idle + 1 if accuracy < best_accuracy + MIN_IMPROVEMENT else 0
        )
        if accuracy > best_accuracy:
            self._best = self.network
        return (
            self._n_idle > self.settings.patience
            or len(self._accuracies) >= self.settings.epochs
        )

    def best(self) -> Network:
        return replace(
            self._best,
            parameters=self._best.parameters.astype(float),
            valid_accuracy=self._accuracies,
        )
