"""Forward and backward passes of a small, closed set of network layers in
NumPy, used inside Spark tasks by the scoring and training jobs.

A network is a list of layer specs (plain dicts, so they serialise to JSON)
and a dict of named parameter arrays.  Parametric layers are numbered from 1
in order; their parameters are ``"<n>.W"`` and ``"<n>.b"``.

Layer specs:
  dense(in, out)                  y = x W^T + b; with a leading axis in W, b and x, as many
                                  networks side by side
  conv(in, out, k=3, pad=1)       stride-1 2-D convolution on (N, C, H, W)
  maxpool(k=2[, stride=k])        max pooling over k x k windows (floor)
  upsample(size=(h, w))           nearest-neighbour resize
  standardize(mean, sd[, limit])  fixed (x - mean) / sd, the scaler stored with a model;
                                  held within +-limit where one is given
  flatten / reshape(shape)
  relu / leaky_relu(slope) / sigmoid / tanh
  dropout(p)                      inverted dropout, active only in training
  lstm(in, hidden, layers)        stacked LSTM over (N, T, in); returns the
                                  last step's top-layer state
"""

from __future__ import annotations

import numpy as np

PARAMETRIC = {"dense", "conv", "lstm"}


# ---------------------------------------------------------------- parameters

def parametric_layers(spec: list[dict]) -> list[tuple[int, dict]]:
    """(number from 1, layer) for every layer with parameters."""
    out = []
    for layer in spec:
        if layer["type"] in PARAMETRIC:
            out.append((len(out) + 1, layer))
    return out


def param_shapes(spec: list[dict]) -> dict[str, tuple[int, ...]]:
    shapes: dict[str, tuple[int, ...]] = {}
    for n, layer in parametric_layers(spec):
        if layer["type"] == "dense":
            shapes[f"{n}.W"] = (layer["out"], layer["in"])
            shapes[f"{n}.b"] = (layer["out"],)
        elif layer["type"] == "conv":
            k = layer.get("k", 3)
            shapes[f"{n}.W"] = (layer["out"], layer["in"], k, k)
            shapes[f"{n}.b"] = (layer["out"],)
        else:
            h = layer["hidden"]
            for depth in range(layer.get("layers", 1)):
                width = layer["in"] if depth == 0 else h
                shapes[f"{n}.{depth}.Wx"] = (4 * h, width)
                shapes[f"{n}.{depth}.Wh"] = (4 * h, h)
                shapes[f"{n}.{depth}.b"] = (4 * h,)
    return shapes


def init_params(spec: list[dict], seed: int, dtype=np.float32) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) initial weights from a seed."""
    rng = np.random.default_rng(seed)
    shapes = param_shapes(spec)
    params = {}
    for name, shape in shapes.items():
        parts = name.split(".")
        if len(parts) == 3:  # recurrent weights: bound from the hidden width
            fan_in = shapes[f"{parts[0]}.{parts[1]}.Wh"][1]
        elif parts[1] == "W":
            fan_in = _fan_in(shape)
        else:
            fan_in = _fan_in(shapes[f"{parts[0]}.W"])
        bound = 1.0 / np.sqrt(max(fan_in, 1))
        params[name] = rng.uniform(-bound, bound, size=shape).astype(dtype)
    return params


def _fan_in(shape: tuple[int, ...]) -> int:
    return int(np.prod(shape[1:]))


def start_at_mean(spec: list[dict], params: dict[str, np.ndarray], mean: np.ndarray) -> None:
    """Shift the last bias of an autoencoder so that, untrained, it answers the mean input
    with that mean (a convolution: with its mean colour).  Its last layer is an activation."""
    raw = {"tanh": np.arctanh, "sigmoid": lambda y: np.log(y / (1 - y))}[spec[-1]["type"]]
    out = forward(spec[:-1], params, mean[None])[0][0]
    around = tuple(range(1, out.ndim))  # all axes but the units or channels
    bias = params[f"{len(parametric_layers(spec))}.b"]
    bias += (raw(np.clip(mean.mean(axis=around), 1e-3, 0.99)) - out.mean(axis=around)).astype(bias.dtype)


def fixed_params(spec: list[dict], dtype=np.float64) -> dict[str, np.ndarray]:
    """Deterministic test weights, exact in binary: weight (i, j) of
    parametric layer l is ((7i + 3j + l) mod 11 - 5) / 16 and bias i is
    ((5i + l) mod 7 - 3) / 16, where j runs over the flattened inputs of a
    unit (channel, row, column for a convolution)."""
    params = {}
    for name, shape in param_shapes(spec).items():
        layer_no = int(name.split(".")[0])
        if name.endswith(".b"):
            i = np.arange(shape[0])
            params[name] = (((5 * i + layer_no) % 7 - 3) / 16).astype(dtype)
        else:
            rows, cols = shape[0], int(np.prod(shape[1:]))
            i = np.arange(rows)[:, None]
            j = np.arange(cols)[None, :]
            params[name] = (((7 * i + 3 * j + layer_no) % 11 - 5) / 16).astype(dtype).reshape(shape)
    return params


# ------------------------------------------------------------------- forward

def _conv_cols(x: np.ndarray, k: int, pad: int) -> tuple[np.ndarray, tuple[int, int]]:
    """For each image a matrix with a column for each place that the kernel takes, and
    how many places lie below and beside each other."""
    n, c, h, w = x.shape
    xp = np.zeros((n, c, h + 2 * pad, w + 2 * pad), x.dtype)
    xp[:, :, pad:pad + h, pad:pad + w] = x
    ho, wo = h + 2 * pad - k + 1, w + 2 * pad - k + 1
    cols = np.empty((n, c, k, k, ho, wo), x.dtype)
    for u in range(k):
        for v in range(k):
            cols[:, :, u, v] = xp[:, :, u:u + ho, v:v + wo]
    return cols.reshape(n, c * k * k, ho * wo), (ho, wo)


def _is_narrow(layer: dict) -> bool:
    """Whether a convolution has fewer channels above than below.  Then it is cheaper to
    lay out the upper ones for every place in the kernel than the lower ones."""
    return layer["out"] < layer["in"] and layer.get("pad", 1) < layer.get("k", 3)


def _narrow_conv(x: np.ndarray, W: np.ndarray, pad: int) -> np.ndarray:
    """Multiplies every pixel with the whole kernel, then shifts and sums the products."""
    (n, c, h, w), (o, _, k, _) = x.shape, W.shape
    products = (W.transpose(0, 2, 3, 1).reshape(-1, c) @ x.reshape(n, c, h * w)).reshape(n, o, k, k, h, w)
    far = k - 1 - pad  # the first place of the kernel that has all its pixels, from the padded corner
    full = np.zeros((n, o, h + k - 1, w + k - 1), products.dtype)
    for u in range(k):
        for v in range(k):
            full[:, :, k - 1 - u:k - 1 - u + h, k - 1 - v:k - 1 - v + w] += products[:, :, u, v]
    return full[:, :, far:far + h + 2 * pad - k + 1, far:far + w + 2 * pad - k + 1]


def _windows(shape: tuple, layer: dict) -> list[tuple[slice, slice]]:
    """For each place within a pooling window, the rows and columns that the windows
    have there."""
    k = layer.get("k", 2)
    stride = layer.get("stride", k)
    along = [[slice(at, at + (side - k) // stride * stride + 1, stride) for at in range(k)] for side in shape[2:]]
    return [(rows, columns) for rows in along[0] for columns in along[1]]


def _upsample_index(src: int, dst: int) -> np.ndarray:
    return np.floor(np.arange(dst) * (src / dst)).astype(np.int64)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def forward(spec: list[dict], params: dict[str, np.ndarray], x: np.ndarray, train: bool = False,
            rng: np.random.Generator | None = None, keep: bool = False, taps: set[int] | None = None):
    """Run the network.  Returns ``(output, caches, tapped)``: caches are
    kept for :func:`backward` when ``keep`` is set, and ``tapped`` maps the
    index of each layer in ``taps`` to its output."""
    caches = []
    tapped = {}
    n_param = 0
    for idx, layer in enumerate(spec):
        kind = layer["type"]
        cache = None
        if kind == "dense":
            n_param += 1
            W, b = params[f"{n_param}.W"], params[f"{n_param}.b"]
            cache = x
            x = x @ np.swapaxes(W, -1, -2) + b[..., None, :]
        elif kind == "conv":
            n_param += 1
            W, b = params[f"{n_param}.W"], params[f"{n_param}.b"]
            k, pad = layer.get("k", 3), layer.get("pad", 1)
            if _is_narrow(layer):
                cache = (x, x.shape)
                x = _narrow_conv(x, W, pad) + b[:, None, None]
            else:
                cols, places = _conv_cols(x, k, pad)
                cache = (cols, x.shape)
                x = cols.transpose(0, 2, 1) @ W.reshape(len(W), -1).T  # this way round is the faster product
                x = (x + b).transpose(0, 2, 1).reshape(len(x), len(W), *places)
        elif kind == "maxpool":
            windows = _windows(x.shape, layer)
            top = x[:, :, windows[0][0], windows[0][1]].copy()
            for rows, columns in windows[1:]:
                np.maximum(top, x[:, :, rows, columns], out=top)
            cache = (x, top)
            x = top
        elif kind == "upsample":
            th, tw = layer["size"]
            ri, ci = _upsample_index(x.shape[2], th), _upsample_index(x.shape[3], tw)
            cache = (ri, ci, x.shape)
            x = x[:, :, ri][:, :, :, ci]
        elif kind == "standardize":
            sd = np.asarray(layer["sd"], dtype=x.dtype)
            cache = sd
            x = (x - np.asarray(layer["mean"], dtype=x.dtype)) / sd
            if "limit" in layer:
                cache = np.where(np.abs(x) <= layer["limit"], sd, np.inf)
                x = np.clip(x, -layer["limit"], layer["limit"])
        elif kind == "flatten":
            cache = x.shape
            x = x.reshape(x.shape[0], -1)
        elif kind == "reshape":
            cache = x.shape
            x = x.reshape(x.shape[0], *layer["shape"])
        elif kind == "relu":
            x = np.maximum(x, 0)
            cache = x
        elif kind == "leaky_relu":
            slope = layer.get("slope", 0.01)
            cache = np.where(x > 0, 1.0, slope).astype(x.dtype)
            x = x * cache
        elif kind == "sigmoid":
            x = _sigmoid(x)
            cache = x
        elif kind == "tanh":
            x = np.tanh(x)
            cache = x
        elif kind == "dropout":
            if train and layer["p"] > 0:
                mask = (rng.random(x.shape) >= layer["p"]).astype(x.dtype) / (1.0 - layer["p"])
                cache = mask
                x = x * mask
        elif kind == "lstm":
            n_param += 1
            x, cache = _lstm_forward(layer, params, n_param, x)
        else:
            raise ValueError(f"unknown layer type {kind}")
        caches.append(cache if keep else None)
        if taps and idx in taps:
            tapped[idx] = x
    return x, caches, tapped


def _lstm_forward(layer, params, n_param, x):
    h_size = layer["hidden"]
    depth_caches = []
    seq = x  # N, T, in
    for depth in range(layer.get("layers", 1)):
        Wx, Wh, b = (params[f"{n_param}.{depth}.Wx"], params[f"{n_param}.{depth}.Wh"],
                     params[f"{n_param}.{depth}.b"])
        n, t, _ = seq.shape
        h = np.zeros((n, h_size), dtype=seq.dtype)
        c = np.zeros((n, h_size), dtype=seq.dtype)
        xw = seq @ Wx.T + b  # N, T, 4H
        steps = []
        outs = np.empty((n, t, h_size), dtype=seq.dtype)
        for s in range(t):
            z = xw[:, s] + h @ Wh.T
            i = _sigmoid(z[:, :h_size])
            f = _sigmoid(z[:, h_size:2 * h_size])
            g = np.tanh(z[:, 2 * h_size:3 * h_size])
            o = _sigmoid(z[:, 3 * h_size:])
            c_prev, h_prev = c, h
            c = f * c_prev + i * g
            tc = np.tanh(c)
            h = o * tc
            steps.append((i, f, g, o, c_prev, h_prev, tc))
            outs[:, s] = h
        depth_caches.append((seq, steps))
        seq = outs
    return seq[:, -1], depth_caches


def lstm_step(layer: dict, params: dict[str, np.ndarray], n_param: int, x: np.ndarray, state: np.ndarray) -> None:
    """Let stacked LSTM layers read one more input, in place.  ``state`` holds for each layer
    outputs and cells, (layers, 2, N, hidden); ``x`` has N rows, or one for all."""
    size = layer["hidden"]
    for depth, (h, c) in enumerate(state):
        Wx, Wh, b = (params[f"{n_param}.{depth}.{name}"] for name in ("Wx", "Wh", "b"))
        z = h @ Wh.T + (x @ Wx.T + b)
        i, f, o = (_sigmoid(z[:, k * size:(k + 1) * size]) for k in (0, 1, 3))
        c *= f
        c += i * np.tanh(z[:, 2 * size:3 * size])
        np.multiply(o, np.tanh(c), out=h)
        x = h


# ------------------------------------------------------------------ backward

def backward(spec: list[dict], params: dict[str, np.ndarray], caches: list, grad: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of every parameter given the gradient at the output.  What lies below
    the first layer with parameters needs none."""
    grads: dict[str, np.ndarray] = {}
    n_param = len(parametric_layers(spec))
    for layer, cache in zip(reversed(spec), reversed(caches)):
        if not n_param:
            break
        kind = layer["type"]
        if kind == "dense":
            W = params[f"{n_param}.W"]
            grads[f"{n_param}.W"] = np.swapaxes(grad, -1, -2) @ cache
            grads[f"{n_param}.b"] = grad.sum(axis=-2)
            n_param -= 1
            grad = grad @ W if n_param else None
        elif kind == "conv":
            W = params[f"{n_param}.W"]
            cols, in_shape = cache
            k, pad = layer.get("k", 3), layer.get("pad", 1)
            n, o, ho, wo = grad.shape
            if _is_narrow(layer):
                _, c, h, w = in_shape
                grads[f"{n_param}.b"] = grad.sum(axis=(0, 2, 3))
                above, _ = _conv_cols(grad, k, k - 1 - pad)  # from a pixel's side the kernel is turned round
                turned = (above @ cols.reshape(n, c, h * w).transpose(0, 2, 1)).sum(axis=0).reshape(o, k, k, c)
                grads[f"{n_param}.W"] = turned[:, ::-1, ::-1].transpose(0, 3, 1, 2)
                n_param -= 1
                if n_param:
                    grad = (W[:, :, ::-1, ::-1].transpose(1, 0, 2, 3).reshape(c, -1) @ above).reshape(in_shape)
                continue
            flat = np.ascontiguousarray(grad).reshape(n, o, -1)
            grads[f"{n_param}.W"] = (flat @ cols.transpose(0, 2, 1)).sum(axis=0).reshape(W.shape)
            grads[f"{n_param}.b"] = flat.sum(axis=(0, 2))
            n_param -= 1
            if n_param:
                _, c, h, w = in_shape
                dcols = (W.reshape(o, -1).T @ flat).reshape(n, c, k, k, ho, wo)
                dxp = np.zeros((n, c, h + 2 * pad, w + 2 * pad), dtype=grad.dtype)
                for u in range(k):
                    for v in range(k):
                        dxp[:, :, u:u + ho, v:v + wo] += dcols[:, :, u, v]
                grad = dxp[:, :, pad:pad + h, pad:pad + w]
        elif kind == "maxpool":
            held, top = cache
            full, free = np.zeros(held.shape, dtype=grad.dtype), np.ones(top.shape, bool)
            for rows, columns in _windows(held.shape, layer):  # the first of equal values gets the gradient
                here = (held[:, :, rows, columns] == top) & free
                full[:, :, rows, columns] += grad * here
                free ^= here
            grad = full
        elif kind == "upsample":
            ri, ci, in_shape = cache
            down, across = ((np.arange(side)[:, None] == index).astype(grad.dtype) for side, index in zip(in_shape[2:], (ri, ci)))
            grad = down @ grad @ across.T
        elif kind == "standardize":
            grad = grad / cache
        elif kind in ("flatten", "reshape"):
            grad = grad.reshape(cache)
        elif kind == "relu":
            grad = grad * (cache > 0)
        elif kind == "leaky_relu":
            grad = grad * cache
        elif kind == "sigmoid":
            grad = grad * cache * (1.0 - cache)
        elif kind == "tanh":
            grad = grad * (1.0 - cache * cache)
        elif kind == "dropout":
            if cache is not None:
                grad = grad * cache
        elif kind == "lstm":
            grad = _lstm_backward(layer, params, n_param, cache, grad, grads)
            n_param -= 1
    return grads


def _lstm_backward(layer, params, n_param, depth_caches, grad_last, grads):
    h_size = layer["hidden"]
    upstream = None  # gradient w.r.t. every step's output of the layer above
    for depth in reversed(range(layer.get("layers", 1))):
        Wx, Wh = params[f"{n_param}.{depth}.Wx"], params[f"{n_param}.{depth}.Wh"]
        seq, steps = depth_caches[depth]
        n, t, width = seq.shape
        dWx = np.zeros_like(Wx)
        dWh = np.zeros_like(Wh)
        db = np.zeros(4 * h_size, dtype=grad_last.dtype)
        dseq = np.zeros_like(seq)
        dh_next = np.zeros((n, h_size), dtype=grad_last.dtype)
        dc_next = np.zeros((n, h_size), dtype=grad_last.dtype)
        for s in reversed(range(t)):
            i, f, g, o, c_prev, h_prev, tc = steps[s]
            dh = dh_next.copy()
            if upstream is not None:
                dh += upstream[:, s]
            elif s == t - 1:
                dh += grad_last
            dc = dc_next + dh * o * (1.0 - tc * tc)
            dz = np.concatenate([dc * g * i * (1.0 - i), dc * c_prev * f * (1.0 - f),
                                 dc * i * (1.0 - g * g), dh * tc * o * (1.0 - o)], axis=1)
            dWx += dz.T @ seq[:, s]
            dWh += dz.T @ h_prev
            db += dz.sum(axis=0)
            dseq[:, s] = dz @ Wx
            dh_next = dz @ Wh
            dc_next = dc * f
        grads[f"{n_param}.{depth}.Wx"] = dWx
        grads[f"{n_param}.{depth}.Wh"] = dWh
        grads[f"{n_param}.{depth}.b"] = db
        upstream = dseq
    return upstream


# -------------------------------------------------------------------- losses

def log_softmax(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return z - (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))


def cross_entropy(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row softmax cross-entropy of raw logits against index targets,
    and its gradient with respect to the logits (per row, unscaled)."""
    lsm = log_softmax(z)
    rows = np.arange(len(y))
    loss = -lsm[rows, y]
    grad = np.exp(lsm)
    grad[rows, y] -= 1.0
    return loss, grad


def squared_error(pred: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-row mean squared error over elements and its gradient (per row)."""
    diff = pred - target.reshape(pred.shape)
    per_row = (diff * diff).reshape(len(diff), -1).mean(axis=1)
    elements = int(np.prod(diff.shape[1:])) if diff.ndim > 1 else 1
    return per_row, 2.0 * diff / elements


# ---------------------------------------------------------------- optimizers

def optimizer_step(params: dict, grads: dict, state: dict, options: dict) -> None:
    """One in-place update.  ``options``: ``optimizer`` ('adam' or 'sgd'),
    ``lr``, ``momentum``, ``weight_decay`` (an L2 term added to the
    gradient), ``betas``, ``eps``."""
    lr = options["lr"]
    decay = options.get("weight_decay", 0.0)
    kind = options.get("optimizer", "adam")
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    for name, g in grads.items():
        if decay:
            g = g + decay * params[name]
        if kind == "sgd":
            mom = options.get("momentum", 0.0)
            if mom:
                buf = state.get(f"m.{name}")
                if buf is None:
                    buf = state[f"m.{name}"] = g.copy()
                else:
                    buf *= mom
                    buf += g
                g = buf
            params[name] -= lr * g
        else:
            b1, b2 = options.get("betas", (0.9, 0.999))
            eps = options.get("eps", 1e-8)
            if f"m.{name}" not in state:
                state[f"m.{name}"], state[f"v.{name}"] = np.zeros_like(g), np.zeros_like(g)
            m, v = state[f"m.{name}"], state[f"v.{name}"]
            m *= b1
            m += (1 - b1) * g
            v *= b2
            v += (1 - b2) * g * g
            params[name] -= (lr / (1 - b1 ** t) * m / (np.sqrt(v / (1 - b2 ** t)) + eps)).astype(params[name].dtype, copy=False)
