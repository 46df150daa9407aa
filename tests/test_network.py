"""Tests for neural network gradients, parity with single-node training, and early stopping on synthetic data."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from cohortwise.models import examples as examples_module
from cohortwise.models.losses import LOG_LOSS
from cohortwise.models.network import Network, _compute_block_gradients, train_networks
from cohortwise.models.settings import NeuralNetwork
from tests.support import to_dense_matrix, make_example_sets, make_examples

EXAMPLES = make_examples(600)


def log_loss(log_odds, outcomes):
    return np.logaddexp(0, log_odds) - outcomes * log_odds


def trained(spark, *settings, n_shards=3):
    networks = dict(
        train_networks(
            make_example_sets(spark, [EXAMPLES], n_shards),
            [(0, model_settings) for model_settings in settings],
        )
    )
    return [networks[model_idx] for model_idx in range(len(settings))]


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_gradients_match_finite_differences(activation, monkeypatch):
    monkeypatch.setattr(examples_module, "PIECE_CELLS", 30)
    batch = EXAMPLES.take(slice(40))
    parameters = np.random.default_rng(0).normal(size=72)

    def loss(delta):
        return log_loss(
            Network([9, 5, 3, 1], activation, parameters + delta).log_odds(
                to_dense_matrix(batch)
            ),
            batch.targets,
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)).sum() / 2e-6
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        Network([9, 5, 3, 1], activation, parameters).gradient(batch),
        numerical_gradient,
        atol=1e-6,
    )


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_large_batch_gradient_is_correct_without_materializing_full_activations(
    activation,
):
    batch = make_examples(60_000)
    parameters = np.random.default_rng(0).normal(0, 0.1, 11_201)
    network = Network([9, 100, 100, 1], activation, parameters)
    tracemalloc.start()
    gradient = network.gradient(batch)
    margins = network.margins(batch.features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 60_000 * 100 * 8 / 2
    mini_batches = (batch.take(slice(start, None, 60)) for start in range(60))
    np.testing.assert_allclose(
        gradient, sum(map(network.gradient, mini_batches)), atol=1e-8
    )
    np.testing.assert_allclose(
        margins, network.log_odds(to_dense_matrix(batch)), atol=1e-12
    )


def test_networks_in_same_fit_share_feature_matrices(monkeypatch):
    networks = [
        Network([9, 5, 3, 1], "tanh", parameters)
        for parameters in np.random.default_rng(0).normal(size=(4, 72))
    ]
    expected = [network.gradient(EXAMPLES) for network in networks]
    batch = (*EXAMPLES.features, EXAMPLES.targets)
    original_matrix = examples_module.Vectors.matrix
    matrix_calls = []
    monkeypatch.setattr(
        examples_module.Vectors,
        "matrix",
        lambda *args: matrix_calls.append(1) or original_matrix(*args),
    )
    actual = dict(
        _compute_block_gradients(
            LOG_LOSS,
            {i: (0, vars(network)) for i, network in enumerate(networks)},
            {0: (batch, batch)},
        )
    )
    np.testing.assert_equal([actual[i, "gradient"] for i in range(4)], expected)
    assert len(matrix_calls) == 2


def test_distributed_training_matches_single_node_adam(spark):
    settings = NeuralNetwork(6, 4, "tanh", l2=2.0, epochs=1, batches=4)
    network, actual = trained(spark, replace(settings, learning_rate=0), settings)
    is_weight, first_moment, second_moment = np.zeros((3, len(network.parameters)))
    for weights, _ in network.layers(is_weight):
        weights[:] = 1
    for step in range(1, 5):
        batch = EXAMPLES.take(
            ~EXAMPLES.is_spare & ((EXAMPLES.draws >> 32) % 4 == step - 1)
        )
        gradient = (
            network.gradient(batch) / len(batch.keys)
            + 2 * settings.l2 / 400 * is_weight * network.parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        network = replace(
            network, parameters=network.parameters - settings.learning_rate * update
        )
    np.testing.assert_allclose(actual.parameters, network.parameters, atol=1e-4)


def test_early_stopping_respects_patience_and_restores_best_epoch(spark):
    frozen_network, trained_network = trained(
        spark,
        NeuralNetwork(learning_rate=0, batches=1),
        NeuralNetwork(patience=3, batches=2),
    )
    validation_set = EXAMPLES.take(EXAMPLES.is_spare)
    history = trained_network.valid_accuracy
    assert (
        len(frozen_network.valid_accuracy) == 12
        and len(history) == np.argmax(history) + 5
    )
    assert np.mean(
        (trained_network.log_odds(to_dense_matrix(validation_set)) >= 0)
        == validation_set.targets
    ) == max(history)


def test_queued_networks_match_concurrently_trained_weights(spark, monkeypatch):
    example_sets = make_example_sets(spark, [EXAMPLES], 2)
    units_and_epochs = [(6, 3), (6, 1), (6, 1), (30, 1)]
    models = [
        (0, NeuralNetwork(units, 4, epochs=epochs, batches=2))
        for units, epochs in units_and_epochs
    ]
    concurrent = dict(train_networks(example_sets, models))
    monkeypatch.setattr("cohortwise.models.network.PASS_WEIGHTS", 160)
    queued = dict(train_networks(example_sets, models))
    assert (list(concurrent), list(queued)) == ([1, 2, 3, 0], [1, 2, 0, 3])
    np.testing.assert_equal(
        [queued[i].parameters for i in concurrent],
        [network.parameters for network in concurrent.values()],
    )


def test_examples_are_prepared_once_across_epochs(spark):
    example_sets = make_example_sets(spark, [EXAMPLES], 2)
    n_prepared = spark.sparkContext.accumulator(0)

    def with_call_counter(get_examples):
        return lambda fit, **options: n_prepared.add(1) or get_examples(fit, **options)

    settings = NeuralNetwork(6, 4, epochs=5, batches=2)
    ((_, network),) = train_networks(
        replace(example_sets, shards=example_sets.shards.map(with_call_counter)),
        [(0, settings)],
    )
    assert len(network.valid_accuracy) == 5 and n_prepared.value == 2 * (
        settings.batches + 1
    )


def test_unknown_activation_raises():
    with pytest.raises(ValueError, match="Unknown activation"):
        Network([1, 1], "sigmoid", np.zeros(2))
