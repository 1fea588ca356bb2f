"""Finite-difference checks of the network layers' gradients."""

import numpy as np
import pytest

from tessera.models import nn

SPECS = {
    "conv_to_fewer_channels": ([{"type": "conv", "in": 2, "out": 5}, {"type": "conv", "in": 5, "out": 2, "pad": 0}, {"type": "flatten"},
                                {"type": "dense", "in": 24, "out": 3}], (3, 2, 6, 5), "ce"),
    "mlp": ([{"type": "dense", "in": 5, "out": 6}, {"type": "relu"}, {"type": "dense", "in": 6, "out": 4},
             {"type": "leaky_relu", "slope": 0.01}, {"type": "dense", "in": 4, "out": 3}], (4, 5), "ce"),
    "cnn": ([{"type": "conv", "in": 2, "out": 3}, {"type": "relu"}, {"type": "maxpool", "k": 2},
             {"type": "conv", "in": 3, "out": 2}, {"type": "flatten"}, {"type": "dense", "in": 2 * 3 * 3, "out": 3}],
            (3, 2, 6, 7), "ce"),
    "overlap": ([{"type": "conv", "in": 1, "out": 2, "pad": 2}, {"type": "relu"}, {"type": "maxpool", "k": 3, "stride": 2},
                 {"type": "flatten"}, {"type": "dense", "in": 2 * 3 * 4, "out": 3}], (3, 1, 6, 7), "ce"),
    "autoencoder": ([{"type": "conv", "in": 1, "out": 2}, {"type": "maxpool", "k": 2}, {"type": "flatten"},
                     {"type": "dense", "in": 8, "out": 8}, {"type": "sigmoid"}, {"type": "reshape", "shape": [2, 2, 2]},
                     {"type": "upsample", "size": [4, 4]}, {"type": "conv", "in": 2, "out": 1}, {"type": "tanh"}],
                    (2, 1, 4, 4), "mse"),
    "lstm": ([{"type": "lstm", "in": 1, "hidden": 4, "layers": 2}, {"type": "dense", "in": 4, "out": 3}],
             (3, 5, 1), "ce"),
}


@pytest.mark.parametrize("name", list(SPECS))
def test_gradients_match_finite_differences(name):
    spec, shape, loss_kind = SPECS[name]
    rng = np.random.default_rng(0)
    params = nn.init_params(spec, seed=1, dtype=np.float64)
    x = rng.normal(size=shape)
    y = rng.integers(0, 3, size=shape[0])

    def loss_of(p):
        out, caches, _ = nn.forward(spec, p, x, keep=True)
        if loss_kind == "ce":
            per_row, g = nn.cross_entropy(out, y)
        else:
            per_row, g = nn.squared_error(out, x)
        return per_row.mean(), caches, g / len(per_row)

    _, caches, g = loss_of(params)
    grads = nn.backward(spec, params, caches, g)
    eps = 1e-6
    for pname, value in params.items():
        flat = value.reshape(-1)
        for idx in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up = loss_of(params)[0]
            flat[idx] = old - eps
            down = loss_of(params)[0]
            flat[idx] = old
            numeric = (up - down) / (2 * eps)
            assert abs(numeric - grads[pname].reshape(-1)[idx]) < 1e-5 + 1e-4 * abs(numeric), (pname, idx)


def test_fixed_params_follow_the_rule():
    spec = [{"type": "dense", "in": 7, "out": 18}, {"type": "relu"}, {"type": "dense", "in": 18, "out": 9}]
    p = nn.fixed_params(spec)
    assert p["1.W"][2, 3] == ((7 * 2 + 3 * 3 + 1) % 11 - 5) / 16
    assert p["2.b"][4] == ((5 * 4 + 2) % 7 - 3) / 16


def test_standardized_values_stay_within_the_limit():
    spec = [{"type": "standardize", "mean": [1.0, 1.0], "sd": [2.0, 2.0], "limit": 3.0}]
    out, _, _ = nn.forward(spec, {}, np.array([[5.0, 999.0], [-999.0, 1.0]]), keep=True)
    assert out.tolist() == [[2.0, 3.0], [-3.0, 0.0]]
