"""Toxicity: a text classifier whose scores do not depend on which group a text names.

Labelled texts that mention a group (``IDENTITY_TERMS``) are paired with a copy in which every
such term is swapped for another of its kind. Besides the usual log loss, training penalises the
squared change of the score between the two. Naming a group then says nothing by itself, and
neutral mentions of groups that are often insulted are not taken for insults.

Besides word n-grams the model sees how words begin. Forms of one word share their beginning, so
that languages with many endings and few labelled texts are learnt too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourglass.llm.linear import Ftrl, Settings, sigmoid
from hourglass.llm.ngrams import ngram_counts

#: Letters in the beginnings of words that are features.
STEM_LENGTHS = range(4, 9)
#: Terms that may stand for each other in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "blind", "deaf", "elderly"),
)


def swapped(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next of its kind, upper case kept at its start."""
    following = {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}
    if following.keys().isdisjoint(re.findall(r"\w+", text.lower())):
        return text

    def swap(match: re.Match) -> str:
        # Ignoring case, patterns also take the long s and the dotless i, which lower() leaves as they are.
        other = following.get(match[0].lower(), match[0])
        return other.capitalize() if match[0][0].isupper() else other

    return re.sub(rf"\b(?:{'|'.join(map(re.escape, following))})\b", swap, text, flags=re.IGNORECASE)


def features(text: str | None, bits: int) -> np.ndarray:
    """Where the weights of a text lie: each n-gram and beginning of a word once, in lower case, and the intercept."""
    text = (text or "").lower()
    words = set(re.findall(r"\w+", text))
    stems = {word[:length] for length in STEM_LENGTHS for word in words if len(word) >= length}
    # Another seed than that of whole words, which may be spelt alike.
    hashes = np.fromiter((xxh64_intdigest(stem, 5) for stem in stems), np.uint64, len(stems)) >> np.uint64(64 - bits)
    return np.append(np.union1d(ngram_counts(text, bits)[0], hashes.astype(np.int64)), 1 << bits)


def fit(
    examples: list[tuple[str | None, int]],
    settings: Settings = Settings(),
    penalty: float = 1.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> np.ndarray:
    """Weights learnt from (text, 1 if toxic else 0) pairs; ``penalty`` 0 leaves the swaps out."""
    model = Ftrl(settings)
    rows = []
    for text, label in examples:
        own = text or ""
        other = swapped(own, terms) if penalty else own
        at, changed, sign = features(own, settings.bits), np.empty(0, np.int64), np.empty(0)
        if other != own:
            # The n-grams that the swap removes and brings: all others cancel out of the difference.
            changed = np.setxor1d(at, features(other, settings.bits))
            sign = np.where(np.isin(changed, at), 1.0, -1.0)
        rows.append((at, changed, sign, label))
    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            at, changed, sign, label = rows[i]
            model.step(at, np.full(len(at), sigmoid(model.weights(at).sum()) - label))
            if len(changed):
                model.step(changed, 2 * penalty * (model.weights(changed) @ sign) * sign / len(changed))
    return model.weights().astype(np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """The probability that each whole text is toxic; null and empty texts get the intercept's."""
    bits = (len(weights) - 1).bit_length() - 1

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([sigmoid(weights[features(x.as_py(), bits)].sum()) for x in texts], pa.float64())

    return scored(text)
