"""NumPy kernels of the one-layer recurrent classifier, run inside Spark tasks.

The model reads a batch ``x`` of shape ``(n, T, F)`` (time-major steps of F
features).  Per step ``z = x_t W_ih^T + b_ih + h W_hh^T + b_hh`` is split into
gate blocks i, f, g, o; ``c = s(f) c + s(i) tanh(g)`` and ``h = s(o) tanh(c)``
from zero state.  The head is batch norm, a linear layer and a logistic
output.  Parameters use the tensor names of the saved checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np

BN_EPS = 1e-5
BN_MOMENTUM = 0.1

TENSOR_NAMES = (
    "lstm.weight_ih_l0",
    "lstm.weight_hh_l0",
    "lstm.bias_ih_l0",
    "lstm.bias_hh_l0",
    "batch_norm.weight",
    "batch_norm.bias",
    "batch_norm.running_mean",
    "batch_norm.running_var",
    "batch_norm.num_batches_tracked",
    "fc.weight",
    "fc.bias",
)

# Parameters that the optimiser updates (the batch-norm statistics are not).
TRAINABLE = (
    "lstm.weight_ih_l0",
    "lstm.weight_hh_l0",
    "lstm.bias_ih_l0",
    "lstm.bias_hh_l0",
    "batch_norm.weight",
    "batch_norm.bias",
    "fc.weight",
    "fc.bias",
)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def model_from_tensors(tensors: dict[str, tuple[list[int], list[float]]]) -> dict[str, np.ndarray]:
    """Shape flat row-major tensor data into arrays."""
    out = {}
    for name, (shape, data) in tensors.items():
        arr = np.asarray(data, dtype=np.float64)
        out[name] = arr.reshape(tuple(shape)) if len(shape) else arr.reshape(())
    return out


def hidden_size(model: dict[str, np.ndarray]) -> int:
    return int(model["batch_norm.weight"].shape[0])


SCORED_ROWS = 1_000


def lstm_states(model: dict[str, np.ndarray], x: np.ndarray) -> Iterator[np.ndarray]:
    """Hidden state after each step, in the precision of the recurrent weights."""
    w_ih, w_hh = model["lstm.weight_ih_l0"], model["lstm.weight_hh_l0"]
    b = model["lstm.bias_ih_l0"] + model["lstm.bias_hh_l0"]
    x = x.astype(w_hh.dtype, copy=False)
    n, steps, _ = x.shape
    hs = w_hh.shape[1]
    h = np.zeros((n, hs), w_hh.dtype)
    c = np.zeros((n, hs), w_hh.dtype)
    for t in range(steps):
        z = x[:, t, :] @ w_ih.T + b + h @ w_hh.T
        i = sigmoid(z[:, :hs])
        f = sigmoid(z[:, hs:2 * hs])
        g = np.tanh(z[:, 2 * hs:3 * hs])
        o = sigmoid(z[:, 3 * hs:])
        c = f * c + i * g
        h = o * np.tanh(c)
        yield h


def lstm_last_state(model: dict[str, np.ndarray], x: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Hidden state after the last step, or after step ``lengths[i]`` of each row."""
    last = np.zeros((len(x), model["lstm.weight_hh_l0"].shape[1]))
    for t, h in enumerate(lstm_states(model, x)):
        last = h if lengths is None else np.where((t < lengths)[:, None], h, last)
    return last


def predict_each_step(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of label 1 after every step, ``(n, T)``, in one pass of the recurrence."""
    out = np.empty(x.shape[:2])
    for k in range(0, len(x), SCORED_ROWS):
        for t, h in enumerate(lstm_states(model, x[k : k + SCORED_ROWS])):
            out[k : k + SCORED_ROWS, t] = head_probability(model, h)
    return out


def with_single_recurrence(model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``model`` with the recurrence in single precision; the head, and so the probability, keeps its own."""
    return {name: arr.astype(np.float32) if name.startswith("lstm.") else arr for name, arr in model.items()}


def head_probability(model: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Batch norm with running statistics, linear layer and logistic output."""
    u = (h - model["batch_norm.running_mean"]) / np.sqrt(model["batch_norm.running_var"] + BN_EPS)
    u = u * model["batch_norm.weight"] + model["batch_norm.bias"]
    s = u @ model["fc.weight"].reshape(-1) + model["fc.bias"].reshape(())
    return sigmoid(s)


def predict_proba(model: dict[str, np.ndarray], x: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """Probability of label 1 per row, computed for ``SCORED_ROWS`` rows at a time to bound memory."""
    out = np.empty(len(x))
    for k in range(0, len(x), SCORED_ROWS):
        part = slice(k, k + SCORED_ROWS)
        out[part] = head_probability(model, lstm_last_state(model, x[part], None if lengths is None else lengths[part]))
    return out


def init_model(n_features: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Zero biases and Xavier-uniform weights over each whole stacked matrix."""

    def xavier(rows, cols):
        bound = np.sqrt(6.0 / (rows + cols))
        return rng.uniform(-bound, bound, size=(rows, cols))

    g4 = 4 * hidden
    return {
        "lstm.weight_ih_l0": xavier(g4, n_features),
        "lstm.weight_hh_l0": xavier(g4, hidden),
        "lstm.bias_ih_l0": np.zeros(g4),
        "lstm.bias_hh_l0": np.zeros(g4),
        "batch_norm.weight": np.ones(hidden),
        "batch_norm.bias": np.zeros(hidden),
        "batch_norm.running_mean": np.zeros(hidden),
        "batch_norm.running_var": np.ones(hidden),
        "batch_norm.num_batches_tracked": np.zeros(()),
        "fc.weight": xavier(1, hidden),
        "fc.bias": np.zeros(1),
    }


def bce(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row cross-entropy with each logarithm floored at -100."""
    with np.errstate(divide="ignore"):
        lp = np.maximum(np.log(p), -100.0)
        lq = np.maximum(np.log1p(-p), -100.0)
    return -(y * lp + (1.0 - y) * lq)


BLOCK_ROWS = 128  # with batches of a few rows, products with this many rows of the weights are faster than one with all


def train_step(model: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray):
    """Forward with batch statistics and backward through time.

    Computes in the precision of ``model`` and ``x``.  Returns ``(mean loss, probabilities, gradients, batch mean, unbiased batch variance)``.
    Within the recurrence a batch is a matrix of a column per row of ``x``, so that each gate is one piece of memory.
    """
    w_ih, w_hh = model["lstm.weight_ih_l0"], model["lstm.weight_hh_l0"]
    n, steps, width = x.shape
    hs = w_hh.shape[1]
    blocks = w_hh.reshape(-1, gcd(4 * hs, BLOCK_ROWS), hs)
    # The bias is the weight of one more input that is always 1.
    x_all = np.ones((steps, width + 1, n), x.dtype)
    x_all[:, :width] = x.transpose(1, 2, 0)
    bias = model["lstm.bias_ih_l0"] + model["lstm.bias_hh_l0"]
    gates = np.concatenate([w_ih, bias[:, None]], axis=1) @ x_all
    cells = np.zeros((steps + 1, hs, n), x.dtype)
    hidden = np.zeros((steps + 1, hs, n), x.dtype)
    tanh_cells = np.empty((steps, hs, n), x.dtype)
    for t in range(steps):
        z = gates[t]
        if t:  # the first hidden state is zero
            z += (blocks @ hidden[t]).reshape(4 * hs, n)
        i, f, g, o = z.reshape(4, hs, n)
        logistic = z[: 2 * hs], o
        for gate in logistic:
            gate *= 0.5
        np.tanh(z, out=z)
        for gate in logistic:
            gate += 1.0
            gate *= 0.5
        np.multiply(f, cells[t], out=cells[t + 1])
        cells[t + 1] += i * g
        np.tanh(cells[t + 1], out=tanh_cells[t])
        np.multiply(o, tanh_cells[t], out=hidden[t + 1])

    h = np.ascontiguousarray(hidden[steps].T)
    mu = h.mean(axis=0)
    var = h.var(axis=0)
    inv = 1.0 / np.sqrt(var + BN_EPS)
    xhat = (h - mu) * inv
    gamma, beta = model["batch_norm.weight"], model["batch_norm.bias"]
    u = xhat * gamma + beta
    w_fc = model["fc.weight"].reshape(-1)
    s = u @ w_fc + model["fc.bias"].reshape(())
    p = sigmoid(s)
    loss = float(bce(p, y).mean())

    ds = (p - y) / n
    grads = {
        "fc.weight": (u.T @ ds).reshape(1, -1),
        "fc.bias": np.array([ds.sum()]),
    }
    du = np.outer(ds, w_fc)
    grads["batch_norm.weight"] = (du * xhat).sum(axis=0)
    grads["batch_norm.bias"] = du.sum(axis=0)
    dxhat = du * gamma
    dh = np.ascontiguousarray((inv / n * (n * dxhat - dxhat.sum(axis=0) - xhat * (dxhat * xhat).sum(axis=0))).T)

    # Gate gradients of every step are kept, so the weight gradients become one
    # matrix product over all steps instead of one small product per step.
    dzs = np.empty((4 * hs, steps, n), x.dtype)
    dz = np.empty((4, hs, n), x.dtype)
    dc = np.zeros((hs, n), x.dtype)
    for t in range(steps - 1, -1, -1):
        i, f, g, o = gates[t].reshape(4, hs, n)
        tc = tanh_cells[t]
        dh *= o
        dc += dh * (1.0 - tc * tc)
        np.multiply(dh * tc, 1.0 - o, out=dz[3])
        dg = dc * i
        np.multiply(dg, 1.0 - g * g, out=dz[2])
        np.multiply(dg * g, 1.0 - i, out=dz[0])
        dc *= f
        np.multiply(dc * cells[t], 1.0 - f, out=dz[1])
        dzs[:, t] = dz.reshape(4 * hs, n)
        if t:
            dh = (blocks.transpose(0, 2, 1) @ dz.reshape(len(blocks), -1, n)).sum(axis=0)
    dz_all = dzs.reshape(4 * hs, steps * n)
    from_x = dz_all @ x_all.transpose(0, 2, 1).reshape(steps * n, width + 1)
    grads["lstm.weight_ih_l0"] = from_x[:, :width].copy()
    grads["lstm.weight_hh_l0"] = dz_all[:, n:] @ hidden[1:steps].transpose(0, 2, 1).reshape((steps - 1) * n, hs)
    grads["lstm.bias_ih_l0"] = from_x[:, width].copy()
    grads["lstm.bias_hh_l0"] = from_x[:, width].copy()
    var_unbiased = var * n / (n - 1) if n > 1 else var
    return loss, p, grads, mu, var_unbiased


class Adam:
    """Adam with L2 weight decay added to the gradient, over named arrays."""

    BLOCK = 8_192  # values updated at a time, so that they stay in the processor's cache between operations

    def __init__(self, lr=1e-4, betas=(0.9, 0.999), eps=1e-8, weight_decay=1e-4, state=None):
        self.lr, self.b1, self.b2, self.eps, self.wd = lr, betas[0], betas[1], eps, weight_decay
        self.state = state if state is not None else {"step": 0, "m": {}, "v": {}}

    def update(self, model: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        """One step: ``p -= lr / (1 - b1^k) * m / (sqrt(v) / sqrt(1 - b2^k) + eps)``.

        The moments are updated in place; ``model`` gets new arrays.
        """
        st = self.state
        st["step"] += 1
        k = st["step"]
        bias2_sqrt = (1 - self.b2**k) ** 0.5
        step_size = self.lr / (1 - self.b1**k) * bias2_sqrt
        eps = self.eps * bias2_sqrt
        for name, grad in grads.items():
            if name not in st["m"]:
                st["m"][name], st["v"][name] = np.zeros(grad.shape, grad.dtype), np.zeros(grad.shape, grad.dtype)
            moved = np.empty(grad.shape, grad.dtype)
            arrays = [arr.reshape(-1) for arr in (model[name], grad, st["m"][name], st["v"][name], moved)]
            for at in range(0, grad.size, self.BLOCK):
                p, own, m, v, out = (arr[at : at + self.BLOCK] for arr in arrays)
                g = p * self.wd
                g += own
                change = g - m
                change *= 1 - self.b1
                m += change
                g *= g
                g -= v
                g *= 1 - self.b2
                v += g
                np.sqrt(v, out=g)
                g += eps
                np.divide(m, g, out=g)
                g *= step_size
                np.subtract(p, g, out=out)
            model[name] = moved


def update_running_stats(model: dict[str, np.ndarray], mu: np.ndarray, var_unbiased: np.ndarray) -> None:
    m = BN_MOMENTUM
    model["batch_norm.running_mean"] = (1 - m) * model["batch_norm.running_mean"] + m * mu
    model["batch_norm.running_var"] = (1 - m) * model["batch_norm.running_var"] + m * var_unbiased
    model["batch_norm.num_batches_tracked"] = model["batch_norm.num_batches_tracked"] + 1
