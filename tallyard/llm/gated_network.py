"""A gated recurrent language model in numpy, with a class-factored softmax.

Tokens are numbers below CLASSES * PER_CLASS.  A token's probability is that of its class times
its probability within the class, so a step costs the sum of the two sizes, not their product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

HIDDEN = 16
CLASSES = 64
PER_CLASS = 32
TOKENS = CLASSES * PER_CLASS
START = TOKENS  # the input before the first token
WINDOW = 16     # steps that an error is carried back
STREAMS = 64    # texts that are learned from side by side, at least ...
MOST_STREAMS = 512  # ... and at most, where there is enough text for many steps all the same
_STEPS = 200
_PART = 1 << 21     # tokens that are laid out at once
_CHUNK = 1 << 15

Weights = dict[str, np.ndarray]
_SHAPES = {"inputs": (TOKENS + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
           "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
           "words": (CLASSES, HIDDEN, PER_CLASS), "word_bias": (CLASSES, PER_CLASS)}


def initial(counts: np.ndarray, seed: int = 1) -> Weights:
    """Small random weights whose biases give each token its share of the counts."""
    rng = np.random.default_rng(seed)
    weights = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in _SHAPES.items()}
    table = np.maximum(counts / max(counts.sum(), 1), 1e-9).reshape(CLASSES, PER_CLASS)
    weights["class_bias"] = np.log(table.sum(axis=1)).astype(np.float32)
    weights["word_bias"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    for name in ("classes", "words"):
        weights[name] *= np.float32(0.1)
    return weights


def packed(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES])


def unpacked(values: np.ndarray) -> Weights:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = values[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(w: Weights, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, with the reset, update and new values and the state's part in them."""
    given, own = w["inputs"][tokens], state @ w["state"]
    gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
    reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
    return new + update * (state - new), reset, update, new, own[:, 2 * HIDDEN:]


def _by_class(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The classes among the targets and where they are."""
    own = targets // PER_CLASS
    order = np.argsort(own.astype(np.uint8), kind="stable")
    edges = np.searchsorted(own[order], np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(edges)).tolist():
        yield c, order[edges[c]:edges[c + 1]]


def _shares(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the values and their sums by row.

    Biases start as log probabilities, so values stay far below the limit of single precision.
    """
    raised = np.exp(np.minimum(values, 80, out=values))
    return raised, raised @ np.ones(raised.shape[1], np.float32)


def log_probabilities(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target after its state."""
    raised, total = _shares(states @ w["classes"] + w["class_bias"])
    out = raised[np.arange(len(targets)), targets // PER_CLASS] / total
    for c, at in _by_class(targets):
        raised, total = _shares(states[at] @ w["words"][c] + w["word_bias"][c])
        out[at] *= raised[np.arange(len(at)), targets[at] % PER_CLASS] / total
    return np.log(np.maximum(out, 1e-37))


def score(w: Weights, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole text, given as its tokens.

    Texts advance side by side, longest first, and keep their state from window to window.
    """
    total = np.zeros(len(texts))
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, np.int64)
    first = np.cumsum(sizes) - sizes
    state = np.zeros((len(texts), HIDDEN), np.float32)
    last = np.full(len(texts), START)
    at = 0
    while len(sizes) and at < sizes[0]:
        alive = int(np.searchsorted(-sizes, -at))
        steps = min(max(1, _CHUNK // alive), int(sizes[0]) - at)
        states, targets, owners = [], [], []
        for t in range(at, at + steps):
            alive = int(np.searchsorted(-sizes, -t))
            state = state[:alive]
            state = _step(w, last[:alive], state)[0]
            last = flat[first[:alive] + t]
            states.append(state)
            targets.append(last)
            owners.append(alive)
        found = log_probabilities(w, np.concatenate(states), np.concatenate(targets))
        done = 0
        for n in owners:
            total[:n] += found[done:done + n]
            done += n
        at += steps
    out = np.zeros(len(texts))
    out[order] = total
    return out


def _slopes(w: Weights, tokens: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Slopes of the loss over one window (step by stream), and the state after it."""
    kept = []
    for row in tokens:
        state = state * (row != START)[:, None]
        after = _step(w, row, state)
        kept.append((state, *after[1:]))
        state = after[0]
        kept[-1] += (state,)
    states = np.concatenate([k[-1] for k in kept])
    goal = targets.ravel()
    slope = {k: np.zeros_like(v) for k, v in w.items()}
    raised, total = _shares(states @ w["classes"] + w["class_bias"])
    error = np.divide(raised, total[:, None], out=raised)
    error[np.arange(len(goal)), goal // PER_CLASS] -= 1
    slope["classes"], slope["class_bias"] = states.T @ error, error.sum(axis=0)
    back = error @ w["classes"].T
    for c, at in _by_class(goal):
        raised, total = _shares(states[at] @ w["words"][c] + w["word_bias"][c])
        error = np.divide(raised, total[:, None], out=raised)
        error[np.arange(len(at)), goal[at] % PER_CLASS] -= 1
        slope["words"][c], slope["word_bias"][c] = states[at].T @ error, error.sum(axis=0)
        back[at] += error @ w["words"][c].T
    back = back.reshape(*targets.shape, HIDDEN)
    later = np.zeros_like(state)
    given = np.empty((*tokens.shape, 3 * HIDDEN), np.float32)
    for t in range(len(tokens) - 1, -1, -1):
        before, reset, update, new, own, _ = kept[t]
        wanted = back[t] + later
        d_new = wanted * (1 - update) * (1 - new * new)
        d_reset = d_new * own * reset * (1 - reset)
        d_update = wanted * (before - new) * update * (1 - update)
        through = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
        given[t] = np.concatenate([d_reset, d_update, d_new], axis=1)
        slope["state"] += before.T @ through
        later = (wanted * update + through @ w["state"].T) * (tokens[t] != START)[:, None]
    order = np.argsort(tokens, axis=None)
    used, first = np.unique(tokens.ravel()[order], return_index=True)
    slope["inputs"][used] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
    return slope, state


def _parts(texts: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and targets (step by stream) that hold every token of the texts once."""
    def lay_out() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        given = np.concatenate([np.append(START, t[:-1]) for t in held])
        goal = np.concatenate(held)
        while len(goal):
            streams = min(len(goal), MOST_STREAMS, max(STREAMS, len(goal) // (WINDOW * _STEPS)))
            size = len(goal) // streams * streams
            yield given[:size].reshape(streams, -1).T, goal[:size].reshape(streams, -1).T
            given, goal = given[size:], goal[size:]

    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _PART:
            yield from lay_out()
            held, size = [], 0
    if held:
        yield from lay_out()


def learn(w: Weights, texts: Iterable[np.ndarray], rate: float = 0.01) -> Weights:
    """One pass of truncated backpropagation over the texts, each given as its tokens (Adam)."""
    w = {k: v.copy() for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    step = 0
    for given, goal in _parts(texts):
        state = np.zeros((goal.shape[1], HIDDEN), np.float32)
        for at in range(0, len(goal), WINDOW):
            step += 1
            slope, state = _slopes(w, given[at:at + WINDOW], goal[at:at + WINDOW], state)
            for k, v in slope.items():
                v /= goal[at:at + WINDOW].size
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v * v - second[k])
                size = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-5
                w[k] -= (rate * first[k] / (1 - 0.9 ** step) / size).astype(np.float32)
    return w
