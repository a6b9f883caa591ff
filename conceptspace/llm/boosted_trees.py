"""Score documents with gradient-boosted trees over statistics of their text.

Trees grow level by level on binned values (histograms of gradients), all to the
same depth. So a model is a few arrays, and scoring steps all rows through a tree at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conceptspace.llm.common import byte_texts, prepare

MOST_ROWS = 20_000  # labelled rows to learn from

_LETTERS = np.zeros((9, 256))  # classes of bytes whose shares are statistics
for _row, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?",
                               b"#*$%&|<>", b"()[]{}=_/\\@+~^", b" ", b"\n"]):
    _LETTERS[_row, list(_chars)] = 1


def text_statistics(text: bytes) -> list[float]:
    """Length, shares of character classes, and how much words, word pairs and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    share = counts[counts > 0] / n
    w = max(1, len(words))
    pairs = set(zip(words, words[1:]))
    frequent = Counter(words).most_common(1)[0][1] if words else 0
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / w, *(_LETTERS @ counts / n), float(counts[128:].sum() / n),
            float(-(share * np.log2(share)).sum()), len(set(words)) / w, len(pairs) / w, frequent / w,
            sum(a == b for a, b in zip(words, words[1:])) / w, len(set(lines)) / len(lines), len(text) / len(lines)]


def _table(rows: list) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), len(text_statistics(b"")))


@dataclass
class Trees:
    """``feature`` and ``limit`` hold one row per tree and one column per inner node, ``leaf`` one per leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Fit boosted trees for logistic loss. Without rows, every score is 0.5."""
    inner = 2**depth - 1
    if not len(x):
        return Trees(0.0, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
    prior = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(prior / (1 - prior))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(x), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(x), np.int64)
        for level in range(depth):
            at, wide = node - (2**level - 1), 2**level
            best, where = np.zeros(wide), model.feature[t, wide - 1:2 * wide - 1]
            limit = model.limit[t, wide - 1:2 * wide - 1]
            for f, cut in enumerate(cuts):
                cell = at * bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(cell, v, wide * bins).reshape(wide, bins), 1) for v in (gradient, weight))
                gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                gain = gain[:, :len(cut)]
                if gain.shape[1]:
                    k = gain.argmax(1)
                    top = gain[np.arange(wide), k]
                    better = top > best + 1e-9
                    best[better], where[better], limit[better] = top[better], f, cut[k[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += model.leaf[t, leaf]
    return model


def statistics(text: str) -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in byte_texts(texts)], pa.list_(pa.float64()))
    return F.arrow_udf(measure, "array<double>")(F.col(f"`{text}`"))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", most_rows: int = MOST_ROWS) -> Trees:
    """Fit on (text, label 0 or 1). Copies of a text count once.

    Of more than ``most_rows`` texts, those with the smallest hash are used; rows without a label are not.
    """
    prepare(labelled.sparkSession)
    sample = (labelled.where(F.col(label).isNotNull()).dropDuplicates([text, label]).orderBy(F.xxhash64(text), label).limit(most_rows)
              .select(statistics(text).alias("x"), F.col(label).cast("double").alias("y")).toPandas())
    return grow(_table(sample.x.to_list()), sample.y.to_numpy())


def quality_score(model: Trees, text: str = "text") -> Column:
    """Score from 0 to 1 of each text, higher for likelier label 1. Null texts score like empty ones."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_table([text_statistics(t) for t in byte_texts(texts)])), pa.float64())
    return F.arrow_udf(score, "double")(F.col(f"`{text}`"))
