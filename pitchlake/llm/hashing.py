"""64-bit hashes of words and word n-grams, for many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``, from its 0th on."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row)
    return _powers[base]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the number of words of each text."""
    parts = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    upto = np.cumsum(_BYTES[data] * _power(_BASE, len(data))[:len(data)])
    words = mix((upto[ends - 1] - upto[starts - 1]) * _power(_INVERSE, len(data))[starts])
    first = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return words, np.diff(np.searchsorted(starts, first))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A shorter text gives its whole sequence as one, a text without words none.
    """
    words, counts = word_hashes(texts)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        grams += words[k:k + len(grams)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    grams = mix(grams)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(grams[at:at + n - size + 1]))
        else:
            whole = words[at:at + n] * _power(_BASE, size + 1)[1:n + 1]
            out.append(mix(whole.sum(keepdims=True, dtype=np.uint64) + np.uint64(n)) if n else grams[:0])
        at += n
    return out
