"""A character tagger in numpy: a bidirectional LSTM with conditional-random-field transitions."""

from __future__ import annotations

import numpy as np

CHARS, EMBED, HIDDEN = 129, 10, 12


def encode(text: str) -> np.ndarray:
    """ASCII codes; every other character counts as 128."""
    return np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.int64) if text.isascii() else np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128).astype(np.int64)


def new_model(tags: int, seed: int = 0) -> dict:
    rng = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    m = {"embed": small(CHARS, EMBED), "out": small(2 * HIDDEN, tags), "bias": small(tags), "steps": small(tags, tags)}
    for side in ("ahead", "back"):
        m |= {f"{side}_in": small(EMBED, 4 * HIDDEN), f"{side}_own": small(HIDDEN, 4 * HIDDEN), f"{side}_bias": small(4 * HIDDEN)}
    return m


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(m: dict, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time (time first) and what the backward pass needs."""
    given = x @ m[f"{side}_in"] + m[f"{side}_bias"]
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = given[t] + h @ m[f"{side}_own"]
        gates, g = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        before, c = c, f * c + i * g
        tc = np.tanh(c)
        kept.append((h, before, i, f, o, g, tc))
        h = out[t] = o * tc
    return out, kept


def _lstm_gradient(m: dict, side: str, x: np.ndarray, kept: list, dout: np.ndarray, grads: dict) -> np.ndarray:
    dx, dh, dc = np.empty_like(x), 0, 0
    own, given = np.zeros_like(m[f"{side}_own"]), np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    for t in reversed(range(len(x))):
        h, before, i, f, o, g, tc = kept[t]
        dh = dout[t] + dh
        dc = dh * o * (1 - tc**2) + dc
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        own += h.T @ dz
        given[t], dh, dc = dz, dz @ m[f"{side}_own"].T, dc * f
    grads[f"{side}_own"], grads[f"{side}_bias"] = own, given.sum((0, 1))
    grads[f"{side}_in"] = np.tensordot(x, given, ([0, 1], [0, 1]))
    dx[:] = given @ m[f"{side}_in"].T
    return dx


def tag_scores(m: dict, windows: np.ndarray) -> np.ndarray:
    """Each character's score for each tag, for windows of equal length (one per row)."""
    x = m["embed"][windows.T]
    h = np.concatenate([_lstm(m, "ahead", x)[0], _lstm(m, "back", x[::-1])[0][::-1]], axis=2)
    return (h @ m["out"] + m["bias"]).transpose(1, 0, 2)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def _step(m: dict, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
    """The mean loss of tag sequences and its gradients."""
    x, y, rows = m["embed"][windows.T], tags.T, np.arange(len(windows))
    (ahead, keep_a), (back, keep_b) = _lstm(m, "ahead", x), _lstm(m, "back", x[::-1])
    h = np.concatenate([ahead, back[::-1]], axis=2)
    e, steps, n = h @ m["out"] + m["bias"], m["steps"], len(x)
    alpha, beta = np.empty_like(e), np.zeros_like(e)
    alpha[0] = e[0]
    for t in range(1, n):
        alpha[t] = e[t] + _total(alpha[t - 1][:, :, None] + steps, 1)
    for t in range(n - 2, -1, -1):
        beta[t] = _total(steps + (e[t + 1] + beta[t + 1])[:, None, :], 2)
    z = _total(alpha[-1], 1)
    de = np.exp(alpha + beta - z[:, None])
    both = np.exp(alpha[:-1, :, :, None] + steps + (e[1:] + beta[1:])[:, :, None, :] - z[:, None, None]).sum((0, 1))
    score = sum(e[t, rows, y[t]] for t in range(n)) + steps[y[:-1], y[1:]].sum(0)
    np.subtract.at(both, (y[:-1], y[1:]), 1)
    de[np.arange(n)[:, None], rows, y] -= 1
    de, both = (de / len(rows)).astype(np.float32), both / len(rows)
    grads = {"steps": both, "out": np.tensordot(h, de, ([0, 1], [0, 1])), "bias": de.sum((0, 1))}
    dh = de @ m["out"].T
    dx = _lstm_gradient(m, "ahead", x, keep_a, dh[:, :, :HIDDEN], grads)
    dx = dx + _lstm_gradient(m, "back", x[::-1], keep_b, dh[::-1, :, HIDDEN:], grads)[::-1]
    grads["embed"] = np.zeros_like(m["embed"])
    np.add.at(grads["embed"], windows.T, dx)
    return float((z - score).mean()), grads


def fit(windows: np.ndarray, tags: np.ndarray, n_tags: int, epochs: int = 12, batch: int = 64, seed: int = 0) -> dict:
    """Train on windows of character codes with a tag for every character, with Adam."""
    m, rng, first, second, step = new_model(n_tags, seed), np.random.default_rng(seed), {}, {}, 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for k in range(0, len(order), batch):
            picked, step = order[k : k + batch], step + 1
            for name, g in _step(m, windows[picked], tags[picked])[1].items():
                g = np.clip(g, -5, 5)
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.999 * second.get(name, 0) + 0.001 * g**2
                m[name] = (m[name] - 0.01 * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return m


def best_tags(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of one stretch of characters."""
    back, best = np.empty(scores.shape, np.int64), scores[0]
    for t in range(1, len(scores)):
        options = best[:, None] + steps
        back[t] = options.argmax(0)
        best = options[back[t], np.arange(len(steps))] + scores[t]
    out = np.empty(len(scores), np.int64)
    out[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        out[t - 1] = back[t][out[t]]
    return out
