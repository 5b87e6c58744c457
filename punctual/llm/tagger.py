"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are grouped into classes (letters by case, digits, each ASCII mark).
Both LSTM directions feed one score per tag and character; a CRF adds transition
scores, is trained on the likelihood of whole tag sequences and decodes the best
one.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
CLASSES = 40
_MARKS = {mark: 5 + i for i, mark in enumerate("!\"#$%&'()*+,-./:;<=>?@[]^_{|}~\\`")}


def classify(text: str) -> np.ndarray:
    """Character classes: 0 padding, 1 white space, 2 digits, 3 small and 4 other letters, then one per mark."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _TABLE[np.minimum(points, 128)]


def _class_of(letter: str) -> int:
    if letter.isspace() or ord(letter) < 32 or ord(letter) == 127:
        return 1
    return 2 if letter.isdigit() else 3 if letter.islower() else 4 if letter.isalpha() else _MARKS[letter]


_TABLE = np.array([_class_of(chr(i)) for i in range(128)] + [3])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class Tagger:
    """Parameters by name; inputs are matrices of character classes, a window a row."""

    def __init__(self, tags: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {"out": rng.normal(0, 0.2, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for side in ("ahead", "back"):
            self.p[f"{side}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            self.p[f"{side}_own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, in the order of ``x``, and what its gradient needs."""
        h = c = np.zeros((len(x), HIDDEN))
        states, kept = np.empty((*x.shape, HIDDEN)), []
        for t in range(x.shape[1]):
            z = self.p[f"{side}_in"][x[:, t]] + h @ self.p[f"{side}_own"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            take, keep, show = np.split(gates, 3, axis=1)
            before, previous = c, h
            c = keep * c + take * new
            bent = np.tanh(c)
            h = show * bent
            states[:, t] = h
            kept.append((take, keep, show, new, before, bent, previous))
        return states, kept

    def _run_gradient(self, side: str, x: np.ndarray, kept: list, change: np.ndarray) -> dict[str, np.ndarray]:
        own, inner = self.p[f"{side}_own"], np.zeros((CLASSES, 4 * HIDDEN))
        outer, dh, dc = np.zeros_like(own), 0, 0
        for t in reversed(range(x.shape[1])):
            take, keep, show, new, before, bent, previous = kept[t]
            dh = dh + change[:, t]
            dc = dc + dh * show * (1 - bent**2)
            dz = np.hstack([dc * new * take * (1 - take), dc * before * keep * (1 - keep), dh * bent * show * (1 - show), dc * take * (1 - new**2)])
            np.add.at(inner, x[:, t], dz)
            outer += previous.T @ dz
            dh, dc = dz @ own.T, dc * keep
        return {f"{side}_in": inner, f"{side}_own": outer}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, a = self._run("ahead", x)
        back, b = self._run("back", x[:, ::-1])
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, a, b

    def loss(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient by parameter."""
        score, both, a, b = self._scores(x)
        n, steps, kinds = score.shape
        move = self.p["move"]
        left, right = np.empty_like(score), np.zeros_like(score)
        left[:, 0] = score[:, 0]
        for t in range(1, steps):
            left[:, t] = score[:, t] + _log_sum(left[:, t - 1, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            right[:, t] = _log_sum(move + (score[:, t + 1] + right[:, t + 1])[:, None], 2)
        total = _log_sum(left[:, -1], 1)
        error = np.exp(left + right - total[:, None, None])
        pairs = np.exp(left[:, :-1, :, None] + move + (score[:, 1:] + right[:, 1:])[:, :, None] - total[:, None, None, None]).sum(axis=(0, 1))
        rows, places = np.arange(n)[:, None], np.arange(steps)
        right_score = score[rows, places, tags].sum() + move[tags[:, :-1], tags[:, 1:]].sum()
        error[rows, places, tags] -= 1
        np.add.at(pairs, (tags[:, :-1], tags[:, 1:]), -1)
        error, pairs = error / n, pairs / n
        spread = error @ self.p["out"].T
        gradient = {"out": np.einsum("nth,ntk->hk", both, error), "bias": error.sum(axis=(0, 1)), "move": pairs}
        gradient |= self._run_gradient("ahead", x, a, spread[..., :HIDDEN])
        gradient |= self._run_gradient("back", x[:, ::-1], b, spread[:, ::-1, HIDDEN:])
        return float(total.sum() - right_score) / n, gradient

    def fit(self, batches, rate: float = 0.02) -> Tagger:
        """Adam over ``batches`` of (classes, tags)."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step, (x, tags) in enumerate(batches, 1):
            for name, g in self.loss(x, tags)[1].items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                self.p[name] -= rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of every window."""
        score = self._scores(x)[0]
        best, came = score[:, 0], []
        for t in range(1, x.shape[1]):
            paths = best[:, :, None] + self.p["move"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + score[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
