"""Logistic regression on sparse hashed features, fitted on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.texts import map_rows


@dataclass
class Rows:
    """Sparse rows: row ``i`` owns ``index[start[i]:start[i + 1]]`` and its values."""

    start: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        start = np.cumsum([0] + [len(i) for i, _ in rows])
        if not rows:
            return cls(start, np.zeros(0, np.int64), np.zeros(0, np.float32))
        return cls(start, np.concatenate([np.asarray(i, np.int64) for i, _ in rows]),
                   np.concatenate([np.asarray(v, np.float32) for _, v in rows]))

    def __len__(self) -> int:
        return len(self.start) - 1

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.start))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: Rows, labels: np.ndarray, size: int, penalty: float = 1e-4,
                 steps: int = 150, rate: float = 0.1,
                 weights: np.ndarray | None = None, start: np.ndarray | None = None) -> np.ndarray:
    """Weights of ``size`` features and, last, the bias; all zero without rows.

    ``start`` gives the weights to begin with. Full-batch Adam on the mean log loss with an L2 penalty. The same rows in
    the same order always give the same weights.
    """
    w = np.zeros(size + 1) if start is None else start.copy()
    if not len(rows):
        return w
    weights = np.ones(len(rows)) if weights is None else weights
    weights = weights / max(weights.sum(), 1e-9)
    owner, first, second = rows.owner(), np.zeros(size + 1), np.zeros(size + 1)
    each = np.empty(len(owner))  # one buffer for all steps
    for step in range(1, steps + 1):
        np.take(w, rows.index, out=each, mode="clip")
        each *= rows.value
        error = (sigmoid(np.bincount(owner, each, len(rows)) + w[-1]) - labels) * weights
        np.take(error, owner, out=each, mode="clip")
        each *= rows.value
        gradient = np.append(np.bincount(rows.index, each, size), error.sum())
        gradient[:-1] += penalty * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def scores(rows: Rows, w: np.ndarray) -> np.ndarray:
    """Log odds of every row."""
    return np.bincount(rows.owner(), w[rows.index] * rows.value, len(rows)) + w[-1]


def calibrate(z: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn log odds of held-back rows into honest ones."""
    if len(z) < 10 or labels.min() == labels.max():
        return 1.0, 0.0
    spread = float(np.std(z)) or 1.0
    rows = Rows(np.arange(len(z) + 1), np.zeros(len(z), np.int64), z / spread)
    slope, offset = fit_logistic(rows, labels, 1, 1e-3, steps)
    return (float(slope) / spread, float(offset)) if slope > 0 else (1.0, 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents: (doc_id, label, text), one per doc_id.

    The bound is on labelled rows to learn from. They are those with the
    smallest hashes of their ids, so reruns choose the same. A doc_id labelled
    twice gets its labels' majority, 1 on a tie.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The limit bounds the broadcast side.
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"))


def collect_features(sample: DataFrame, features: Callable[[str], tuple[np.ndarray, np.ndarray]],
                     ) -> tuple[np.ndarray, Rows]:
    """Labels and sparse features of a bounded sample, in doc_id order.

    Features are made on the executors; of several texts with one doc_id one
    counts, always the same.
    """
    def run(text: str) -> tuple:
        index, value = features(text)
        return index.tolist(), value.tolist()

    found = map_rows(sample, run, "doc_id long, label int, idx array<int>, val array<float>", keep=2)
    rows = (found.groupBy("doc_id").agg(F.min(F.struct("label", "idx", "val")).alias("r"))
            .select("doc_id", "r.*").toArrow().sort_by("doc_id"))
    pairs = list(zip(rows["idx"].to_numpy(), rows["val"].to_numpy())) if rows.num_rows else []
    return rows["label"].to_numpy().astype(float), Rows.of(pairs)
