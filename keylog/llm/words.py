"""64-bit hashes of the words of many texts at once, and of runs of words.

Texts are joined into one byte array. A word's hash is the difference of two
prefix sums of a polynomial over its bytes, so all words cost a few numpy
passes over the bytes, whatever their number.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
# The inverse of BASE modulo 2**64: BASE * INVERSE == 1.
INVERSE = U64(pow(int(BASE), -1, 1 << 64))

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

# Everything but letters, digits and bytes of non-ASCII characters.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[128:] = False
for first, last in (b"09", b"AZ", b"az"):
    PUNCTUATION[first : last + 1] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter hashes over all 64 bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


# A random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * BASE)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse."""
    up, down = np.full(size, BASE, dtype=U64), np.full(size, INVERSE, dtype=U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[str], blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them.

    ``blank`` tells for each byte value whether it separates words.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    gap = blank[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = powers(size)
    total = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    begin = np.cumsum([1, *[len(e) + 1 for e in encoded]])
    return hashes, np.searchsorted(start, begin)


def gram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of each text, and the bounds of each text's runs.

    A text of fewer words has one run of all its words, and none without words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    last = np.repeat(bounds[1:], runs)
    out = np.zeros(len(first), dtype=U64)
    padded = np.concatenate([words, np.zeros(n, dtype=U64)])
    for k in range(n):
        word = padded[first + k]
        if (counts < n).any():
            word = np.where(first + k < last, word, U64(0))
        out = (out + word) * BASE + U64(k + 1)
    return mix(out), out_bounds
