"""Vectorised hashes of the words of a byte buffer, equal in every batch and on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Powers are kept for data of up to this length.
KEPT_POWERS = 1 << 19


class Powers:
    """The powers computed last for each base. A copy sent to another process starts empty."""

    def __init__(self) -> None:
        self.known: dict[int, np.ndarray] = {}

    def __reduce__(self):
        return Powers, ()

    def __call__(self, base: int, n: int) -> np.ndarray:
        """base**0 to base**(n - 1), modulo 2**64."""
        out = self.known.get(base)
        if out is None or len(out) < n:
            out = np.full(max(n, KEPT_POWERS), base, np.uint64)
            out[0] = 1
            np.multiply.accumulate(out, out=out)
            if n <= KEPT_POWERS:
                self.known[base] = out
        return out[:n]


powers = Powers()


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice `data[start:end]` of a byte array, from one pass over it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string or binary array and the offsets of its values; NULL is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def small_slices(texts: pa.Array, most: int = 1 << 18):
    """Cut an Arrow array into runs of about `most` bytes, which work arrays of 8 bytes for each still fit
    the processor's cache; a longer text stands alone."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


#: True for the bytes that separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the texts `data[at[i]:at[i + 1]]`, and the bounds of each text's words."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~IS_SPACE[data]
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    # A text's edge also ends a word.
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = word[1:-1][edges]
    last[edges - 1] = word[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return slice_hashes(data, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, at)


def shingles(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` words in a row of each text, and their bounds by text.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    word, bounds = words(data, at)
    counts = np.diff(bounds)
    padded = np.concatenate([word, np.zeros(width, np.uint64)])
    many = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(many)
    place = np.arange(many.sum()) + np.repeat(bounds[:-1] - (ends - many), many)
    stop = np.repeat(bounds[1:], many)
    total = np.zeros(len(place), np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + np.where(place + k < stop, padded[place + k], np.uint64(0))
    return mix(total), np.concatenate([[0], ends])
