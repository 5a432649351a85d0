"""Hashed character n-grams and a small logistic regression, in NumPy.

Texts are scored without building feature matrices: the weight of every
n-gram is looked up in place and summed per text, a bounded stretch of
bytes at a time, so one very long text needs no more memory than many
short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = 1 << 18


def packed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more entry than texts)."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    starts = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) for e in encoded], out=starts[1:])
    return np.frombuffer(b"".join(encoded), np.uint8), starts


def _buckets(data: np.ndarray, n: int, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hash buckets of the n-grams (n up to 4) at consecutive positions, stretch by stretch."""
    for at in range(0, len(data) - n + 1, _STEP):
        end = min(at + _STEP, len(data) - n + 1)
        code = data[at:end].astype(np.uint32)
        for j in range(1, n):
            code = (code << np.uint32(8)) | data[at + j:end + j]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(2654435761) + np.uint32(n)
        mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(2246822519)
        yield at, mixed >> np.uint32(32 - bits)


def gram_frequencies(texts: list[str | None], sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """One row per text: the share of its n-grams in each of ``2 ** bits`` buckets."""
    data, starts = packed(texts)
    out = np.zeros((len(texts), 1 << bits), np.float32)
    for n in sizes:
        for at, buckets in _buckets(data, n, bits):
            for row in range(np.searchsorted(starts, at, "right") - 1, len(texts)):
                lo, hi = max(starts[row], at) - at, min(starts[row + 1] - n + 1, at + len(buckets)) - at
                if starts[row] >= at + len(buckets):
                    break
                if hi > lo:
                    out[row] += np.bincount(buckets[lo:hi], minlength=1 << bits)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def gram_scores(texts: list[str | None], weights: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """``gram_frequencies(texts) @ weights`` for weights of shape (buckets, classes)."""
    data, starts = packed(texts)
    total = np.zeros((len(texts), weights.shape[1]))
    grams = np.zeros(len(texts))
    bits = int(weights.shape[0]).bit_length() - 1
    for n in sizes:
        grams += np.maximum(np.diff(starts) - n + 1, 0)
        for at, buckets in _buckets(data, n, bits):
            first = np.searchsorted(starts, at, "right") - 1
            last = np.searchsorted(starts, at + len(buckets), "left")
            lo = np.clip(starts[first:last] - at, 0, len(buckets))
            hi = np.maximum(np.clip(starts[first + 1:last + 1] - n + 1 - at, 0, len(buckets)), lo)
            for k in range(weights.shape[1]):
                running = np.zeros(len(buckets) + 1)
                np.cumsum(weights[:, k][buckets], out=running[1:])
                total[first:last, k] += running[hi] - running[lo]
    return total / np.maximum(grams, 1)[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, decay: float = 1e-4, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by accelerated gradient descent.

    ``y`` holds one probability per class and row; returns weights of shape
    (features, classes) and one bias per class.  Deterministic.
    """
    weight = np.ones(len(x)) if weight is None else np.asarray(weight, float)
    share = (weight / weight.sum())[:, None]
    norms = (x.astype(np.float64) ** 2).sum(axis=1)
    scale = 1.0 / max(norms.mean() ** 0.5, 1e-12)
    x = x.astype(np.float64) * scale
    rate = 1.0 / (0.5 * (norms.max() * scale**2 + 1.0) + decay)
    w = np.zeros((x.shape[1], y.shape[1]))
    b = np.zeros(y.shape[1])
    ahead_w, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        miss = (softmax(x @ ahead_w + ahead_b) - y) * share
        next_w = ahead_w - rate * (x.T @ miss + decay * ahead_w)
        next_b = ahead_b - rate * miss.sum(axis=0)
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead_w = next_w + (t - 1) / t_next * (next_w - w)
        ahead_b = next_b + (t - 1) / t_next * (next_b - b)
        w, b, t = next_w, next_b, t_next
    return w * scale, b
