"""Text quality: logistic regression over hashed word n-grams, trained by FTRL-proximal.

The follow-the-regularised-leader updates keep two sums per feature, so that features seen
rarely keep a weight of exactly zero. A score is one sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.llm.linear import Ftrl, Settings, sigmoid
from hourglass.llm.ngrams import ngram_counts


def feature_values(counts: np.ndarray) -> np.ndarray:
    """Damped counts of unit length, so that long and short texts weigh alike."""
    values = np.sqrt(counts)
    return values / max(np.linalg.norm(values), 1e-12)


def with_intercept(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_counts(text, bits)
    return np.append(features, 1 << bits), np.append(feature_values(counts), 1.0)


def fit(examples: list[tuple[str | None, int]], settings: Settings = Settings()) -> np.ndarray:
    """Weights learnt from (text, label 0 or 1) pairs. Without examples all are zero."""
    model = Ftrl(settings)
    rows = [(*with_intercept(text, settings.bits), label) for text, label in examples]
    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            model.step(at, (sigmoid(model.weights(at) @ values) - label) * values)
    return model.weights().astype(np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability of label 1 for each whole text; null and empty texts get the intercept's."""
    bits = (len(weights) - 1).bit_length() - 1

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = []
        for one in texts:
            features, values = with_intercept(one.as_py(), bits)
            scores.append(sigmoid(weights[features] @ values))
        return pa.array(scores, pa.float64())

    return scored(text)
