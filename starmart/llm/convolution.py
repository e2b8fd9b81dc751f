"""A small character convolutional network in numpy: yes or no for a window of text."""

from __future__ import annotations

import numpy as np

LETTERS = 97  # printable ASCII from 2, other characters 1, padding 0
WIDTH = 5


def encode_windows(windows: list[str], size: int) -> np.ndarray:
    """Character numbers of equally long windows; shorter ones are padded at the end."""
    raw = "".join(w.ljust(size, "\0")[:size] for w in windows).encode("utf-32-le")
    codes = np.frombuffer(raw, "<u4").reshape(-1, size)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1)).astype(np.uint8)


class CharacterNetwork:
    """Embedding, one convolution, the greatest answer of each filter before and from ``split`` on, one output."""

    def __init__(self, split: int, embedding: int = 8, filters: int = 24, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.split = split
        self.weights = {
            "letters": draw(0, 0.5, (LETTERS, embedding)),
            "filters": draw(0, (2 / (WIDTH * embedding)) ** 0.5, (WIDTH * embedding, filters)),
            "shift": np.zeros(filters),
            "output": draw(0, 0.1, 2 * filters),
            "bias": np.zeros(1),
        }

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        rows, places = len(codes), codes.shape[1] - WIDTH + 1
        letters = w["letters"].T.astype(np.float32).take(codes, 1)
        spans = np.stack([letters[:, :, at : at + places] for at in range(WIDTH)])  # each filter then reads along a text
        answers = (w["filters"].T.astype(np.float32) @ spans.reshape(len(w["filters"]), -1)).reshape(-1, rows, places)
        tops = np.stack([answers[:, :, : self.split].argmax(2), answers[:, :, self.split :].argmax(2) + self.split])
        pooled = np.take_along_axis(answers[None], tops[..., None], 3)[..., 0] + w["shift"][:, None]
        active = np.maximum(pooled, 0).reshape(-1, rows)
        return tops, active, w["output"] @ active + w["bias"]

    def log_odds(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self._forward(codes[a : a + 128])[2] for a in range(0, len(codes), 128))])

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 12, rate: float = 0.004, batch: int = 128, seed: int = 2) -> None:
        """Adam on the logistic loss."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(codes))
            for at in (order[a : a + batch] for a in range(0, len(order), batch)):
                step += 1
                for key, slope in self._slopes(codes[at], labels[at]).items():
                    first[key] += 0.1 * (slope - first[key])
                    second[key] += 0.001 * (slope**2 - second[key])
                    self.weights[key] -= rate * (first[key] / (1 - 0.9**step)) / ((second[key] / (1 - 0.999**step)) ** 0.5 + 1e-8)

    def _slopes(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        tops, active, odds = self._forward(codes)
        error = (1 / (1 + np.exp(-odds)) - labels) / len(codes)
        back = (w["output"][:, None] * error * (active > 0)).reshape(tops.shape)
        # What each filter is to change at each of its places for each letter: the slopes of filters and letters follow from it.
        filters = len(w["shift"])
        read = codes[np.arange(len(codes))[:, None], tops[..., None] + np.arange(WIDTH)]
        cells = (np.arange(filters)[:, None, None] * WIDTH + np.arange(WIDTH)) * LETTERS + read
        change = np.bincount(cells.ravel(), np.repeat(back.ravel(), WIDTH), filters * WIDTH * LETTERS).reshape(filters, WIDTH, LETTERS)
        return {
            "output": active @ error,
            "bias": error.sum(keepdims=True),
            "shift": back.sum((0, 2)),
            "filters": (change @ w["letters"]).reshape(filters, -1).T,
            "letters": change.reshape(-1, LETTERS).T @ w["filters"].reshape(WIDTH, -1, filters).transpose(2, 0, 1).reshape(filters * WIDTH, -1),
        }
