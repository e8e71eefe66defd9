"""Training sparse linear models on a bounded sample of labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """How a model is trained: ``2**bits`` features, passes over the examples, and FTRL's rates."""

    bits: int = 18
    passes: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1


class Ftrl:
    """Weights under follow-the-regularised-leader (FTRL-proximal) updates; the last is the intercept."""

    def __init__(self, settings: Settings):
        self.settings = settings
        self.sums = np.zeros((1 << settings.bits) + 1)
        self.squares = np.zeros((1 << settings.bits) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        s, z = self.settings, self.sums[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(self.squares[at])) / s.alpha + s.l2)

    def step(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Take in the loss's gradient by the weights ``at`` (each at most once)."""
        weights, before = self.weights(at), self.squares[at]
        self.squares[at] = after = before + gradient**2
        self.sums[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.settings.alpha * weights


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> list[tuple[str | None, int]]:
    """At most ``limit`` texts with their 0 or 1 in the column ``label`` of ``labels``.

    The ids are chosen first, evenly by their hash, so that only the chosen texts are fetched.
    Rows without an id or with another label are passed over.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    # In one order always, so that training gives the same weights again.
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.label, r.text or ""))]
