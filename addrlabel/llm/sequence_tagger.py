"""A bidirectional LSTM with a CRF layer over characters, in numpy.

Small enough to be trained in seconds on the driver and to be sent to every
task.  Both directions run side by side as one batched matrix product.
"""

from __future__ import annotations

import numpy as np

_KNOWN = "abcdefghijklmnopqrstuvwxyz@.+-()[]_% \n:=\"',/"
PADDING, DIGIT, UPPER, OTHER = (len(_KNOWN) + k for k in range(4))
CLASSES = len(_KNOWN) + 4
_TABLE = np.full(128, OTHER, np.int64)
for _i, _c in enumerate(_KNOWN):
    _TABLE[ord(_c)] = _i
_TABLE[ord("0"):ord("9") + 1] = DIGIT
_TABLE[ord("A"):ord("Z") + 1] = UPPER


def character_classes(text: str) -> np.ndarray:
    """The input class of each character; digits share one, as do capitals and all other signs."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _TABLE[np.minimum(points, 127)], OTHER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Windows are integer arrays of shape (length, windows); so are the tags."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5, precision: type = np.float32):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {
            "input": draw.normal(0, 0.3, (2, CLASSES, 4 * hidden)),
            "recurrent": draw.normal(0, 0.5 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "output": draw.normal(0, 0.3, (2, hidden, tags)),
            "bias": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        self.p = {k: v.astype(precision) for k, v in self.p.items()}
        self.p["input"][:, :, hidden:2 * hidden] += 1.0

    def _states(self, x: np.ndarray, keep: bool = False):
        """Hidden states (2, length, windows, hidden); the second direction reads backwards."""
        length, count = x.shape
        n = self.hidden
        both = np.stack([x, x[::-1]])
        kind = self.p["bias"].dtype
        h, c = np.zeros((2, count, n), kind), np.zeros((2, count, n), kind)
        states, saved = np.empty((2, length, count, n), kind), []
        direction = np.arange(2)[:, None]
        for t in range(length):
            gates = self.p["input"][direction, both[:, t]] + h @ self.p["recurrent"]
            s = _sigmoid(gates[..., :3 * n])
            g = np.tanh(gates[..., 3 * n:])
            before, c = c, s[..., n:2 * n] * c + s[..., :n] * g
            squashed = np.tanh(c)
            if keep:
                saved.append((h, before, s, g, squashed))
            h = s[..., 2 * n:] * squashed
            states[:, t] = h
        return states, saved, both

    def emissions(self, x: np.ndarray) -> np.ndarray:
        states = self._states(x)[0]
        return states[0] @ self.p["output"][0] + states[1, ::-1] @ self.p["output"][1] + self.p["bias"]

    def best_tags(self, emitted: np.ndarray) -> np.ndarray:
        """The best tag sequence (length, sequences) for scores of shape (length, sequences, tags) (Viterbi)."""
        moves, score, back = self.p["moves"], emitted[0], []
        for t in range(1, len(emitted)):
            paths = score[:, :, None] + moves
            back.append(paths.argmax(1).astype(np.uint8))
            score = paths.max(1) + emitted[t]
        tags = [score.argmax(1)]
        rows = np.arange(emitted.shape[1])
        for step in reversed(back):
            tags.append(step[rows, tags[-1]])
        return np.stack(tags[::-1])

    def tag(self, sequences: list[np.ndarray], window: int, at_once: int = 512) -> list[np.ndarray]:
        """The best tags of sequences of any length.

        Overlapping windows score the characters, each character in a window that shows
        its surroundings on both sides.  The scores are joined before they are decoded,
        so it makes no difference where a window ends.
        """
        scores = [np.zeros((len(s), len(self.p["bias"])), self.p["bias"].dtype) for s in sequences]
        places = [(k, min(start, max(len(s) - window, 0))) for k, s in enumerate(sequences)
                  for start in range(0, max(len(s) - window // 2, 1), window // 2)]
        for low in range(0, len(places), at_once):
            part = places[low:low + at_once]
            x = np.full((window, len(part)), PADDING)
            for i, (k, start) in enumerate(part):
                shown = sequences[k][start:start + window]
                x[:len(shown), i] = shown
            emitted = self.emissions(x)
            for i, (k, start) in enumerate(part):
                skip = window // 4 if start else 0
                scores[k][start + skip:start + window] = emitted[skip:len(scores[k]) - start, i]
        tags: list[np.ndarray] = [np.empty(0, np.int64)] * len(sequences)
        order = sorted((k for k in range(len(sequences)) if len(sequences[k])), key=lambda k: -len(sequences[k]))
        while order:
            longest = len(sequences[order[0]])
            group, order = order[:max(1, at_once * window // longest)], order[max(1, at_once * window // longest):]
            padded = np.full((longest, len(group), len(self.p["bias"])), -1e6, self.p["bias"].dtype)
            padded[:, :, 0] = 0
            for i, k in enumerate(group):
                padded[:len(scores[k]), i] = scores[k]
            for k, best in zip(group, self.best_tags(padded).T):
                tags[k] = best[:len(scores[k])]
        return tags

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags and its gradients."""
        length, count = x.shape
        n, p = self.hidden, self.p
        states, saved, both = self._states(x, keep=True)
        emitted = states[0] @ p["output"][0] + states[1, ::-1] @ p["output"][1] + p["bias"]
        moves, rows = p["moves"], np.arange(count)
        forward, backward = np.empty_like(emitted), np.zeros_like(emitted)
        forward[0] = emitted[0]
        for t in range(1, length):
            forward[t] = _log_sum(forward[t - 1][:, :, None] + moves, 1) + emitted[t]
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(moves + (emitted[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        d_emitted = np.exp(forward + backward - total[:, None])
        pairs = np.exp(forward[:-1, :, :, None] + moves + (emitted[1:] + backward[1:])[:, :, None, :]
                       - total[:, None, None])
        d_moves = pairs.sum((0, 1))
        np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
        gold = np.take_along_axis(emitted, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
        d_emitted[np.arange(length)[:, None], rows, tags] -= 1
        d_states = np.stack([d_emitted @ p["output"][0].T, (d_emitted @ p["output"][1].T)[::-1]])
        grad = {
            "output": np.stack([np.einsum("tbh,tbk->hk", states[0], d_emitted),
                                np.einsum("tbh,tbk->hk", states[1, ::-1], d_emitted)]),
            "bias": d_emitted.sum((0, 1)), "moves": d_moves,
            "recurrent": np.zeros_like(p["recurrent"]), "input": np.zeros_like(p["input"]),
        }
        dh, dc = np.zeros_like(states[:, 0]), np.zeros_like(states[:, 0])
        d_gates = np.empty((length, 2, count, 4 * n), states.dtype)
        for t in range(length - 1, -1, -1):
            h, before, s, g, squashed = saved[t]
            dh = dh + d_states[:, t]
            dc = dc + dh * s[..., 2 * n:] * (1 - squashed ** 2)
            gate = d_gates[t]
            gate[..., :n] = dc * g
            gate[..., n:2 * n] = dc * before
            gate[..., 2 * n:3 * n] = dh * squashed
            gate[..., :3 * n] *= s * (1 - s)
            gate[..., 3 * n:] = dc * s[..., :n] * (1 - g ** 2)
            grad["recurrent"] += h.transpose(0, 2, 1) @ gate
            dh = gate @ p["recurrent"].transpose(0, 2, 1)
            dc = dc * s[..., n:2 * n]
        for d in range(2):
            np.add.at(grad["input"][d], both[d], d_gates[:, d])
        return float(total.sum() - gold) / count, {k: v / count for k, v in grad.items()}

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int, batch: int = 32, rate: float = 0.02,
              seed: int = 5) -> list[float]:
        """Adam over random batches of the windows; returns the losses."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses = []
        for step in range(1, steps + 1):
            chosen = draw.integers(0, x.shape[1], batch)
            loss, grad = self.gradients(x[:, chosen], tags[:, chosen])
            losses.append(loss)
            size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            norm = max(1.0, np.sqrt(sum((g ** 2).sum() for g in grad.values())) / 5)
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * g / norm
                second[k] = 0.99 * second[k] + 0.01 * (g / norm) ** 2
                self.p[k] -= size * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return losses
