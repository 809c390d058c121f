"""Hashed character n-grams of whole texts, computed on arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Characters are read in runs of this many, which bounds the memory of a very long text.
RUN = 1 << 20


@cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over 64 bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


def runs(text: str, overlap: int) -> Iterator[np.ndarray]:
    """The code points of a text in runs; each begins with the last ``overlap`` ones of the run before."""
    for at in range(0, max(1, len(text) - overlap), RUN):
        yield np.frombuffer(text[at:at + RUN + overlap].encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for each window of ``n`` code points."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    size = len(codes) - n + 1
    out = codes[:size].astype(np.uint64)
    for i in range(1, n):
        out *= np.uint64(0x1000193)
        out += codes[i:size + i]
    return mixed(out)
