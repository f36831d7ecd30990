"""Words of a text as stable hashes, shared by the text operators.

A word is a run of letters and digits in lower case. Texts are read as arrays of
code points and all their words are hashed at once.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _codes() -> np.ndarray:
    """A 64-bit value for every code point that is a letter or digit, 0 for all others."""
    known = np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)
    return np.where(known, mix(np.arange(1, 0x110001, dtype=np.uint64)), np.uint64(0))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str | None, stems: tuple[int, ...] = ()) -> np.ndarray:
    """One 64-bit hash per word, in order; none for a null text.

    With ``stems``, the hashes of the words' first so many characters follow,
    for each word that has as many.
    """
    if not text:
        return np.empty(0, np.uint64)
    codes = _codes()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(1 << 16, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    found = [mix((sums[ends] - sums[starts]) * down[starts])]
    for letters in stems:
        long = starts[ends - starts >= letters]
        found.append(mix((sums[long + letters] - sums[long]) * down[long] + np.uint64(letters)))
    return np.concatenate(found)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` words, in order; a shorter text is one run."""
    size = min(size, len(hashes))
    if not size:
        return np.empty(0, np.uint64)
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out += hashes[k : k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(out)
