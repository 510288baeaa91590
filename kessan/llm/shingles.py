"""Documents as sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # a worker needs some fifty bytes for each while it hashes them
STEP = 0x9E3779B97F4A7C15 | 1
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _letter_codes() -> np.ndarray:
    codes = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


CODES = _letter_codes()


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word of the texts in ``data``, and where each text's begin.

    A word is a run of bytes other than ASCII white space, letters A-Z lowered.
    Its code is a polynomial in its bytes, read off running sums.
    """
    solid = np.concatenate([[False], ~SPACE[data], [False]])
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    joined = bounds[(solid[bounds] & solid[bounds + 1])]
    begins[joined] = ends[joined] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    n = len(data)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(CODES[data] * _powers(STEP, n)[:n], dtype=np.uint64)])
    codes = (sums[ends] - sums[begins]) * _powers(pow(STEP, -1, 2**64), n)[begins]
    return scramble(codes), np.searchsorted(begins, bounds)


def _gram(codes: np.ndarray, size: int) -> np.ndarray:
    n = len(codes) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = scramble(total + codes[k:k + n])
    return total


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text.  A text with
    fewer words has one shingle of all its words; one without words has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        codes, words = word_codes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        grams = _gram(codes, size) if len(codes) >= size else codes[:0]
        for a, b in zip(words[:-1], words[1:]):
            yield np.unique(grams[a:b - size + 1]) if b - a >= size else _gram(codes[a:b], b - a) if b > a else codes[:0]
        first = last
