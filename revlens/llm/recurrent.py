"""A small gated recurrent network over symbols with a class-factored softmax, in NumPy.

The probability of a symbol is that of its class times that of the symbol within the class, so
a prediction touches about two square roots of the vocabulary instead of all of it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np

HIDDEN = 16
WINDOW = 32

#: Symbols that scoring predicts at a time, over all texts that are still running.
SCORED_SYMBOLS = 16384


class Network:
    """Parameters of the network for ``size`` symbols; symbol 0 ends and starts a text."""

    def __init__(self, size: int, seed: int = 7):
        self.size = size
        self.width = max(1, int(np.ceil(np.sqrt(size))))
        self.classes = -(-size // self.width)
        rng = np.random.default_rng(seed)
        shapes = {"inputs": (size, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "to_class": (HIDDEN, self.classes), "class_bias": (self.classes,), "to_symbol": (size, HIDDEN), "symbol_bias": (size,)}
        self.flat = np.zeros(sum(int(np.prod(s)) for s in shapes.values()), np.float32)
        self.shapes, self.spare = shapes, {}
        self.values = self.split(self.flat)
        for v in self.values.values():
            if v.ndim == 2:
                v[:] = rng.normal(0, 0.1, v.shape)

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Each parameter's part of one long array, not copied."""
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes.values()])
        return {k: part.reshape(shape) for (k, shape), part in zip(self.shapes.items(), np.split(flat, ends[:-1]))}

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Memory for intermediate values, used again by the next window; its content is arbitrary."""
        size = int(np.prod(shape))
        if name not in self.spare or self.spare[name].size < size:
            self.spare[name] = np.empty(size, np.float32)
        return self.spare[name][:size].reshape(shape)

    def start_from(self, times: np.ndarray) -> None:
        """Predict plain symbol frequencies until training has taught more."""
        share = np.log((times + 0.5) / (times + 0.5).sum())
        edges = np.arange(0, self.size, self.width)
        self.values["symbol_bias"][:] = share
        self.values["class_bias"][:] = np.log(np.add.reduceat(np.exp(share), edges))

    def pack(self) -> np.ndarray:
        return self.flat.copy()

    def unpack(self, flat: np.ndarray) -> Network:
        self.flat[:] = flat
        return self

    def run(self, inputs: np.ndarray, state: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """States after each input; ``inputs`` is (steps, texts). ``trace`` receives gates and candidates.

        Within a step every row belongs to one hidden unit, so that each gate is one block of memory.
        The result is valid until the next call.
        """
        # gates are 1 / (1 + exp(-x)), so their share of the sums is kept negative
        sign = np.repeat(np.array([-1, 1], np.float32), [2 * HIDDEN, HIDDEN])
        u, table = np.ascontiguousarray((self.values["state"] * sign).T), self.values["inputs"] * sign
        steps, texts = inputs.shape
        kept = steps if trace is not None else 1
        gates, news, recalled = (self.room(k, kept, n * HIDDEN, texts) for k, n in (("gates", 2), ("news", 1), ("recalled", 3)))
        if trace is not None:
            trace.update(gates=gates, news=news, recalled=recalled[:, 2 * HIDDEN :])
        out, x, state = self.room("states", steps, HIDDEN, texts), self.room("x", 3 * HIDDEN, texts), np.ascontiguousarray(state.T)
        for t, symbols in enumerate(inputs):
            gate, new, q = gates[t % kept], news[t % kept], recalled[t % kept]
            x[:] = table[symbols].T
            np.matmul(u, state, out=q)
            np.add(x[: 2 * HIDDEN], q[: 2 * HIDDEN], out=gate)
            np.exp(gate, out=gate)
            gate += 1
            np.reciprocal(gate, out=gate)
            np.multiply(gate[HIDDEN:], q[2 * HIDDEN :], out=new)
            new += x[2 * HIDDEN :]
            np.tanh(new, out=new)
            following = np.subtract(state, new, out=out[t])
            following *= gate[:HIDDEN]
            following += new
            state = following
        return out.transpose(0, 2, 1)

    def predict(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> np.ndarray:
        """Natural log probability of each target; with ``gradient``, also the states' gradient."""
        v, own, n = self.values, (targets // self.width).astype(np.int16), len(targets)
        # sorted by class, the states of each class are one block; a column per state keeps sums over classes fast
        order = np.argsort(own, kind="stable")
        own, within = own[order], (targets % self.width)[order]
        # the last row of ones meets the biases
        columns = self.room("columns", HIDDEN + 1, n)
        columns[:HIDDEN], columns[HIDDEN] = states[order].T, 1
        edges, at = np.searchsorted(own, np.arange(self.classes + 1)), np.arange(n)
        to_class, to_symbol = np.vstack([v["to_class"], v["class_bias"]]).T, np.column_stack([v["to_symbol"], v["symbol_bias"]])

        def choose(columns, weights, chosen):
            e = np.matmul(weights, columns, out=self.room("odds", len(weights), len(chosen)))
            # states lie between -1 and 1, so this bounds the exponents
            if np.abs(weights).sum(axis=1).max() > 60:
                e -= e.max(axis=0)
            place = chosen * np.int64(len(chosen)) + at[: len(chosen)]
            result = e.ravel()[place]
            np.exp(e, out=e)
            total = e.sum(axis=0)
            result -= np.log(total)
            if gradient is not None:
                e *= np.reciprocal(total, out=total)
                e.ravel()[place] -= 1
            return result, e

        scores, error = choose(columns, to_class, own)
        if gradient is not None:
            pull = np.matmul(v["to_class"], error, out=self.room("pull", HIDDEN, n))
            grown = columns @ error.T
            gradient["to_class"] += grown[:HIDDEN]
            gradient["class_bias"] += grown[HIDDEN]
        for c in np.flatnonzero(np.diff(edges)):
            block, span = slice(edges[c], edges[c + 1]), slice(c * self.width, min((c + 1) * self.width, self.size))
            score, error = choose(columns[:, block], to_symbol[span], within[block])
            scores[block] += score
            if gradient is not None:
                pull[:, block] += v["to_symbol"][span].T @ error
                grown = error @ columns[:, block].T
                gradient["to_symbol"][span] += grown[:, :HIDDEN]
                gradient["symbol_bias"][span] += grown[:, HIDDEN]
        result = np.empty_like(scores if gradient is None else states)
        result[order] = scores if gradient is None else pull.T
        return result

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradient of the mean loss over one window, cut off at the window's start, and the last state."""
        flat, trace = np.zeros_like(self.flat), {}
        grown, (steps, texts) = self.split(flat), inputs.shape
        states = self.run(inputs, state, trace)
        pull, own = np.zeros((steps * texts, HIDDEN), np.float32), np.flatnonzero(mask)
        pull[own] = self.predict(states.reshape(-1, HIDDEN)[own], targets.ravel()[own], grown)
        back = self.room("back", steps, HIDDEN, texts)
        back[:] = pull.reshape(steps, texts, HIDDEN).transpose(0, 2, 1)
        news, recalled, gates, u = trace["news"], trace["recalled"], trace["gates"], self.values["state"]
        # what reaches the gates and the recalled state in one step, and the gates and the candidates in all steps
        through, sums = self.room("through", 3 * HIDDEN, texts), self.room("sums", 3 * HIDDEN, steps, texts)
        to_z, to_r, to_q = through[:HIDDEN], through[HIDDEN : 2 * HIDDEN], through[2 * HIDDEN :]
        for t in range(steps - 1, -1, -1):
            new, z, r, after = news[t], gates[t, :HIDDEN], gates[t, HIDDEN:], states[t].T
            held = back[t] * z
            to_new = back[t] - held
            np.subtract(after, new, out=to_z)
            to_z *= to_new
            slope = new * new
            np.subtract(1, slope, out=slope)
            to_new *= slope
            np.multiply(to_new, r, out=to_q)
            np.subtract(1, r, out=to_r)
            to_r *= recalled[t]
            to_r *= to_q
            grown["state"] += (states[t - 1].T if t else state.T) @ through.T
            sums[: 2 * HIDDEN, t], sums[2 * HIDDEN :, t] = through[: 2 * HIDDEN], to_new
            if t:
                held += u @ through
                back[t - 1] += held
        seen = inputs.ravel()
        for j, row in enumerate(sums.reshape(3 * HIDDEN, -1)):
            grown["inputs"][:, j] = np.bincount(seen, row, self.size)
        flat /= max(1, len(own))
        return grown, states[-1]


class Adam:
    """Adam updates with clipped gradients."""

    def __init__(self, network: Network, rate: float = 0.01):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean, self.square = np.zeros_like(network.flat), np.zeros_like(network.flat)

    def update(self, gradients: dict) -> None:
        self.steps += 1
        g = np.clip(np.concatenate([g.ravel() for g in gradients.values()]), -1, 1)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        step = self.mean / (1 - 0.9**self.steps) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)
        self.network.flat -= self.rate * step


def train(network: Network, texts: Iterable[np.ndarray], batch: int = 256) -> int:
    """Truncated backpropagation over all windows of all texts; returns the symbols seen.

    ``batch`` texts run side by side, each handing its state from window to window. When one
    ends, the next takes its place. Once fewer are left, windows grow longer, so that every
    update learns from about as many symbols.
    """
    optimiser, seen, waiting = Adam(network), 0, iter(texts)
    running = [(text, 0) for text in islice(waiting, batch)]
    state = np.zeros((len(running), HIDDEN), np.float32)
    while running:
        steps = min(WINDOW * batch // len(running), max(len(text) - start for text, start in running))
        targets, ends = np.zeros((len(running), steps), np.int64), np.zeros(len(running), np.int64)
        inputs = np.zeros_like(targets)
        for j, (text, start) in enumerate(running):
            part = text[start : start + steps]
            targets[j, : len(part)], ends[j] = part, len(part)
            if start:
                inputs[j, 0] = text[start - 1]
        inputs[:, 1:] = targets[:, :-1]
        inputs, targets, mask = np.ascontiguousarray(inputs.T), np.ascontiguousarray(targets.T), np.arange(steps)[:, None] < ends
        gradients, last = network.gradients(inputs, targets, mask, state)
        optimiser.update(gradients)
        seen += int(ends.sum())
        following, states = [], []
        for (text, start), reached in zip(running, last):
            if start + steps < len(text):
                following.append((text, start + steps))
                states.append(reached)
            elif (text := next(waiting, None)) is not None:
                following.append((text, 0))
                states.append(np.zeros(HIDDEN, np.float32))
        running, state = following, np.array(states)
    return seen


def log_likelihoods(network: Network, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log probability of each whole text; the state is carried from window to window.

    ``symbols`` holds all texts back to back, each with its end symbol.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    total, state = np.zeros(len(lengths)), np.zeros((len(lengths), HIDDEN), np.float32)
    previous = np.concatenate([[0], symbols[:-1]])
    previous[starts[:-1]] = 0
    begin, longest = 0, int(lengths.max(initial=0))
    while begin < longest:
        alive = int(np.searchsorted(-lengths[order], -begin, side="left"))
        own = order[:alive]
        steps = min(max(WINDOW, SCORED_SYMBOLS // alive), longest - begin)
        at = starts[:-1][own][None, :] + begin + np.arange(steps)[:, None]
        mask = at < starts[1:][own][None, :]
        at = np.where(mask, at, 0)
        states = network.run(previous[at], state[:alive])
        state[:alive] = states[-1]
        scores = network.predict(states[mask], symbols[at[mask]])
        total[own] += np.bincount(np.nonzero(mask)[1], scores, alive)
        begin += steps
    return total
