"""Tests that reusing buffers across neural network training steps does not change the gradients."""

import numpy as np
import pytest

from hearthmark.models import network
from hearthmark.models.network import DenseNetwork, loss_gradient


@pytest.mark.parametrize(
    "settings", [DenseNetwork(), DenseNetwork(hidden=(6, 4, 5), dropout=0.2)]
)
def test_same_size_batches_reuse_buffers_without_changing_gradients(
    monkeypatch, settings
):
    rng = np.random.default_rng(0)
    layer_sizes = (3, *settings.hidden, 1)
    gradients = []
    x = rng.normal(size=(1030, 3)).astype(np.float32)
    y = rng.normal(size=1030).astype(np.float32)
    state = np.outer([1, 0, 0], settings._initial_weights(layer_sizes)).astype(
        np.float32
    )

    def checked_loss_gradient(*args) -> np.ndarray:
        gradients.append(loss_gradient(*args))
        np.testing.assert_array_equal(gradients[-1], loss_gradient(*args[:4]))
        return gradients[-1]

    monkeypatch.setattr(network, "loss_gradient", checked_loss_gradient)
    settings._descend(state, layer_sizes, x, y, 2, 0, rng)
    assert len(gradients) == 12 and len(set(map(id, gradients))) == 2
