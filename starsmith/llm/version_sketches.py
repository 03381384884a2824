"""Fingerprints of documents that show what differs between two versions.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs: each
paragraph's digest is added to three cells, which hold a count, the digests
combined by exclusive or, and a check value. Subtracting the tables of two
versions cancels the paragraphs they share. A cell with one digest left gives
that digest away, and taking it out of its other cells frees the next one, until
all differences are known. Where that gets stuck, because more differs than the
table can hold, both texts are summed up again in a table four times as large.

Long paragraphs are cut after words picked by their own hash, about every eighth,
so that an edit changes the paragraphs it touches and no others.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsmith.llm.shingles import hashed_words, mixed, slices

_U = np.uint64
#: Cells in each of three parts of a fingerprint; tables for retries are larger.
WIDTH = 4
GROWTH = 4
#: A paragraph ends after a word whose hash is divisible by this.
WORDS_PER_PARAGRAPH = 8


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text each paragraph belongs to and its digest. A paragraph that
    occurs again in a text has another digest each time, so that counts matter."""
    owners, digests = [], []
    for first, _, data, offsets in slices(texts):
        words, firsts = hashed_words(data, offsets, exact=True)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        if not len(words):
            continue
        begins = np.append(True, (words[:-1] % _U(WORDS_PER_PARAGRAPH) == 0) | (owner[1:] != owner[:-1]))
        starts = np.flatnonzero(begins)
        nth = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
        with np.errstate(over="ignore"):
            digests.append(mixed(np.add.reduceat(mixed(words + nth.astype(_U)), starts)))
        owners.append(owner[starts] + first)
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U)
    owner, digest = np.concatenate(owners), np.concatenate(digests)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1]))
    at = np.flatnonzero(new)
    again = np.arange(len(new)) - np.repeat(at, np.diff(np.append(at, len(new))))
    with np.errstate(over="ignore"):
        return owner, np.where(again > 0, mixed(digest + again.astype(_U), 1), digest)


def _cells(digests: np.ndarray, width: int) -> np.ndarray:
    """The three cells of each digest, one in each part of a table."""
    return np.stack([(mixed(digests, 10 + part) % _U(width)).astype(np.int64) + part * width for part in range(3)], axis=1)


def tables(owner: np.ndarray, digest: np.ndarray, count: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, digests and check values of the cells of ``count`` texts."""
    shape = (count, 3 * width)
    counts, keys, checks = np.zeros(shape, np.int64), np.zeros(shape, _U), np.zeros(shape, _U)
    cells = _cells(digest, width)
    check = mixed(digest, 20)
    for part in range(3):
        at = (owner, cells[:, part])
        np.add.at(counts, at, 1)
        np.bitwise_xor.at(keys, at, digest)
        np.bitwise_xor.at(checks, at, check)
    return counts, keys, checks


def peeled(counts: np.ndarray, keys: np.ndarray, checks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take all recoverable digests out of subtracted tables, changing them:
    the table and the digest of each, and whether each table came out empty."""
    rows, found = [], []
    while True:
        row, cell = np.nonzero((np.abs(counts) == 1) & (checks == mixed(keys, 20)))
        if not len(row):
            break
        digest = keys[row, cell]
        _, one = np.unique(np.stack([row.astype(_U), digest]), axis=1, return_index=True)
        row, digest, sign = row[one], digest[one], counts[row[one], cell[one]]
        cells, check = _cells(digest, width), mixed(digest, 20)
        for part in range(3):
            at = (row, cells[:, part])
            np.subtract.at(counts, at, sign)
            np.bitwise_xor.at(keys, at, digest)
            np.bitwise_xor.at(checks, at, check)
        rows.append(row)
        found.append(digest)
    empty = ~(counts.any(axis=1) | keys.any(axis=1))
    none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U)
    return (np.concatenate(rows), np.concatenate(found), empty) if rows else (*none, empty)


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], count: int,
                width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The paragraph digests in which the n-th text of ``a`` and of ``b``
    differ: the number n and the digest of each. ``a`` and ``b`` are what
    ``paragraphs`` gives."""
    left = np.arange(count)
    rows, found = [], []
    while len(left):
        place = np.full(count, -1)
        place[left] = np.arange(len(left))
        x, y = [tables(place[o][place[o] >= 0], d[place[o] >= 0], len(left), width) for o, d in (a, b)]
        row, digest, done = peeled(x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2], width)
        ok = done[row]
        rows.append(left[row[ok]])
        found.append(digest[ok])
        left = left[~done]
        width *= GROWTH
    none = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U)
    return (np.concatenate(rows), np.concatenate(found)) if rows else none


def fingerprints(parts: tuple[np.ndarray, np.ndarray], count: int) -> list[str]:
    """The tables of the smallest size as text."""
    counts, keys, checks = tables(*parts, count, WIDTH)
    return [base64.b85encode(c.astype("<u4").tobytes() + k.tobytes() + x.astype("<u4").tobytes()).decode()
            for c, k, x in zip(counts, keys, checks)]


def with_fingerprints(docs: DataFrame, texts: Sequence[str], pairs: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with, for each text column ``t``, its
    fingerprint ``t_fingerprint``, and for each pair, ``a_b_likeness``: the share
    of paragraphs that both have among those that either has, 1 for two texts
    without words. Null texts count as empty."""
    fields = [*[(f"{t}_fingerprint", "string") for t in texts], *[(f"{a}_{b}_likeness", "double") for a, b in pairs]]
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    used = list(dict.fromkeys([*texts, *[t for p in pairs for t in p]]))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                n = batch.num_rows
                parts = {t: paragraphs(batch[f"_text_{t}"]) for t in used}
                sizes = {t: np.bincount(parts[t][0], minlength=n) for t in used}
                columns = [pa.array(fingerprints(parts[t], n)) for t in texts]
                for a, b in pairs:
                    differing = np.bincount(differences(parts[a], parts[b], n)[0], minlength=n)
                    both = sizes[a] + sizes[b]
                    columns.append(pa.array(np.where(both > 0, (both - differing) / np.maximum(both + differing, 1), 1.0)))
                yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], *columns], names=[*keep, *[f for f, _ in fields]])

    wide = docs.select(*keep, *[docs[t].alias(f"_text_{t}") for t in used])
    return wide.mapInArrow(sketched, ", ".join([schema, *[f"{n} {k}" for n, k in fields]]))
