"""Hashes of the words of a text, and of runs of them.

A word ends at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9E3779B185EBCA87)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _LEFT + (right ^ (right >> np.uint64(29))) * _RIGHT
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, put together from runs of 1, 2, 4, ... words."""
    count = len(words) - length + 1
    if count <= 0:
        return words[:0]
    whole, done, size = None, 0, 1
    while True:
        if length & size:
            part = words[done : done + count]
            whole = part if whole is None else pair(whole, part)
            done += size
        if 2 * size > length:
            return whole
        words = pair(words[:-size], words[size:])
        size *= 2
