"""Small classifiers in numpy, and the calibration they share.

Both are trained in seconds when a job starts and sent to tasks as plain arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Calibration:
    """Turns raw scores into probabilities (Platt scaling)."""

    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Logistic regression of the labels, slightly smoothed, on held-out scores."""
        hits = labels.sum()
        goal = np.where(labels, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
        x, w = np.stack([scores, np.ones_like(scores)], 1), np.zeros(2)
        for _ in range(50):
            p = sigmoid(x @ w)
            slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            w -= np.linalg.solve(slope, x.T @ (p - goal) + 1e-3 * w)
        return cls(*w.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.offset)


def recall_threshold(chances: np.ndarray, labels: np.ndarray, recall: float) -> float:
    """The highest probability at which at least ``recall`` of the positives are still found, 0.5 at most."""
    found = np.sort(chances[labels])
    return min(float(found[int((1 - recall) * len(found))]), 0.5) if len(found) else 0.5


@dataclass
class BoostedTrees:
    """Gradient boosting for two classes: trees of fixed depth over thresholds of numeric features."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.25
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 24)))[:-1] for column in x.T]
        sides = [x[:, [i]] > cut[None, :] for i, cut in enumerate(cuts)]
        score = np.zeros(len(x))
        for _ in range(self.rounds):
            p = sigmoid(score)
            gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
            features, thresholds = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            at = np.zeros(len(x), int)
            for node in range(2**self.depth - 1):
                rows = np.flatnonzero(at == node)
                if len(rows):
                    features[node], thresholds[node] = self._best_cut(rows, gradient, weight, sides, cuts)
                    at[rows] = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            leaf = at - (2**self.depth - 1)
            size = 2**self.depth
            values = self.rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1.0)
            self.trees.append((features, thresholds, values))
            score += values[leaf]
        return self

    @staticmethod
    def _best_cut(rows, gradient, weight, sides, cuts) -> tuple[int, float]:
        g, h = gradient[rows], weight[rows]
        best = (1e-9, 0, np.inf)
        for feature, side in enumerate(sides):
            if not len(cuts[feature]):
                continue
            right = side[rows]
            gr, hr = g @ right, h @ right
            gl, hl = g.sum() - gr, h.sum() - hr
            gain = gr**2 / (hr + 1) + gl**2 / (hl + 1) - g.sum() ** 2 / (h.sum() + 1)
            top = int(gain.argmax())
            if gain[top] > best[0]:
                best = (float(gain[top]), feature, float(cuts[feature][top]))
        return best[1], best[2]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        every = np.arange(len(x))
        for features, thresholds, values in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[every, features[at]] > thresholds[at])
            total += values[at - (2**self.depth - 1)]
        return total


@dataclass
class CharacterNetwork:
    """A convolutional network over characters: embedding, one convolution, pooling, one output.

    Texts are rows of character numbers, 0 meaning no character.  Pooling takes
    the maximum and the mean of every filter, so texts may have any length.
    """

    symbols: int
    embedded: int = 8
    width: int = 5
    filters: int = 24
    seed: int = 5

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        self.w = {
            "embed": random.normal(0, 0.5, (self.symbols, self.embedded)).astype(np.float32),
            "conv": random.normal(0, (self.width * self.embedded) ** -0.5, (self.width * self.embedded, self.filters)).astype(np.float32),
            "bias": np.zeros(self.filters, np.float32),
            "out": random.normal(0, 0.1, 2 * self.filters + 1).astype(np.float32),
        }

    def _forward(self, codes: np.ndarray):
        embedded = self.w["embed"][codes] * (codes > 0)[..., None]
        steps = codes.shape[1] - self.width + 1
        windows = np.concatenate([embedded[:, i : i + steps] for i in range(self.width)], axis=2)
        active = np.maximum(windows @ self.w["conv"] + self.w["bias"], 0)
        used = (codes[:, :steps] > 0)[..., None]
        active = active * used
        count = np.maximum(used.sum(axis=1), 1)
        pooled = np.concatenate([active.max(axis=1), active.sum(axis=1) / count, np.ones((len(codes), 1), np.float32)], axis=1)
        return windows, active, count, pooled

    def score(self, codes: np.ndarray) -> np.ndarray:
        return (self._forward(codes)[3] @ self.w["out"]).astype(np.float64)

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.004) -> CharacterNetwork:
        """Minimise logistic loss with Adam."""
        random, step = np.random.default_rng(self.seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(codes)), max(len(codes) // batch, 1)):
                step += 1
                for name, slope in self._slopes(codes[rows], labels[rows]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.999 * square[name] + 0.001 * slope**2
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.w[name] = (self.w[name] - rate * move).astype(np.float32)
        return self

    def _slopes(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        windows, active, count, pooled = self._forward(codes)
        error = ((sigmoid(pooled @ self.w["out"]) - labels) / len(codes)).astype(np.float32)
        back = error[:, None] * self.w["out"][None, :]
        top, average = back[:, : self.filters], back[:, self.filters : -1]
        inner = np.repeat((average / count)[:, None, :], active.shape[1], axis=1)
        rows, filters = np.indices(top.shape)
        inner[rows, active.argmax(axis=1), filters] += top
        inner *= active > 0
        flat = inner.reshape(-1, self.filters)
        into = (flat @ self.w["conv"].T).reshape(len(codes), -1, self.width, self.embedded)
        placed = np.zeros((*codes.shape, self.embedded), np.float32)
        steps = into.shape[1]
        for i in range(self.width):
            placed[:, i : i + steps] += into[:, :, i]
        embed = np.stack([np.bincount(codes.ravel(), column.ravel(), self.symbols) for column in np.moveaxis(placed, 2, 0)], axis=1)
        embed[0] = 0
        return {"embed": embed, "conv": windows.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "out": pooled.T @ error}
