"""Hashed word shingles and MinHash signatures, computed for many texts at a time.

Texts arrive as Arrow batches. Words are found and hashed on the bytes of all
texts of a slice together, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = x + _U((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into slices of bounded bytes: first and last row, the
    bytes of their texts, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each lower-cased word (A to Z only), and the number of
    the first word of each text, with the count of all words at the end. With
    ``exact``, capitals and the white space after a word count too."""
    visible = ~_SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = visible[inner]  # a word never crosses from one text to the next
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), firsts
    sizes = np.diff(np.append(starts, len(data)))
    places = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(int(sizes.max()), 0x100000001B3, dtype=np.uint64))
        letters = data[starts[0]:] if exact else _LOWER[data[starts[0]:]]
        terms = (letters.astype(np.uint64) + _U(1)) * powers[places]
        if exact:  # space at the beginning of the next text belongs to no word
            ends = offsets[np.searchsorted(offsets, starts, side="right")]
            terms *= places < np.repeat(ends - starts, sizes)
        else:
            terms *= visible[starts[0]:]
        return mixed(np.add.reduceat(terms, starts - starts[0])), firsts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words as sorted 64-bit
    numbers; a text with fewer words has one, made of them all, and a text
    without words, or null, has none."""
    for first, last, data, offsets in slices(texts):
        words, firsts = hashed_words(data, offsets)
        with np.errstate(over="ignore"):
            sums = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
            factors = mixed(np.arange(size, dtype=np.uint64)) | _U(1)
            for k in range(size):
                sums += words[k:k + len(sums)] * factors[k]
            shingles = mixed(sums)
            for start, stop in zip(firsts[:-1], firsts[1:]):
                if stop - start >= size:
                    yield np.unique(shingles[start:stop - size + 1])
                elif stop > start:
                    few = words[start:stop]
                    yield mixed(np.sum(few * factors[:len(few)], keepdims=True, dtype=np.uint64), len(few))
                else:
                    yield np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of several orders. Each number
    also depends on its order, so equal numbers mean the same coordinate."""
    with np.errstate(over="ignore"):
        smallest = np.empty(len(factors), dtype=np.uint64)
        for k, factor in enumerate(factors):
            smallest[k] = (shingles * factor).min()
        return mixed(smallest + factors)
