"""Hashed word n-grams of texts, the sparse features of the text classifiers."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

#: Words, and runs of punctuation, which are tokens of their own.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Stands for a token equal to the one before it, whichever word that is.
REPEATED = np.uint64(0x9E3779B97F4A7C15)
_FIRST, _SECOND = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def ngram_counts(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text, below ``2**bits``, and how often each occurs.

    Features are single tokens and pairs of neighbours. A null or blank text has none.
    """
    tokens = TOKEN.findall(text or "")
    hashes = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    hashes[1:][hashes[1:] == hashes[:-1]] = REPEATED
    pairs = hashes[:-1] * _FIRST + hashes[1:] * _SECOND
    features = np.concatenate([hashes * _FIRST, pairs * _FIRST]) >> np.uint64(64 - bits)
    return np.unique(features.astype(np.int64), return_counts=True)
