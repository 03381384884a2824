"""Removing every byte that lies in a long string which also starts elsewhere.

Sorting all suffixes of a corpus finds its repeats, but there is a suffix for
each byte. Here a cover sample bounds that work: of every 200-byte window, the
32-byte string with the smallest hash is its sample. Equal windows have equal
samples at equal places, so suffixes need comparing only within the bucket of a
sample, and buckets with one member, most of them, are done at once.

Neighbouring windows with the same sample at the same place form a stretch, in
which no two windows can be equal. Stretches that are equal as a whole repeat in
all their windows, so a thousand copies of a page are settled by one comparison.
Only where a bucket holds different stretches, around the edges of what repeats,
are they divided and compared again: first into short stretches, told apart by
all that their windows have in common, then into single windows. One stretch
stands in for all that are equal to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.shingles import mixed, slices
from starsmith.llm.stored import stored
from starsmith.sources.tables import read_source

#: Length of a string that counts as repeated, and of the samples.
LENGTH = 200
SAMPLE = 32

#: Windows in the short stretches that unequal ones are divided into.
SHORT = 16

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


class Substrings:
    """Hashes of any substrings of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        with np.errstate(over="ignore"):
            powers = np.multiply.accumulate(np.full(len(data), _BASE, dtype=_U))
            self._sums = np.append(_U(0), np.add.accumulate(mixed(data.astype(_U)) * powers))
            self._undo = np.multiply.accumulate(np.full(len(data), _INVERSE, dtype=_U))

    def hashed(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mixed((self._sums[stops] - self._sums[starts]) * self._undo[starts])


def cover_samples(substrings: Substrings, size: int, length: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the place of the smallest sample in every window of
    ``length`` bytes; of equal ones, the first."""
    at = np.arange(size - sample + 1)
    hashes = substrings.hashed(at, at + sample)
    places = _U((1 << size.bit_length()) - 1)
    # The place in the low bits decides between equal hashes, and says which sample it was.
    least = (hashes & ~places) | at.astype(_U)
    width, span = length - sample + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    place = np.minimum(least[:size - length + 1], least[width - span:][:size - length + 1]) & places
    return hashes[place.astype(np.int64)], place


def stretches(docs: DataFrame, length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, start, windows, before, sample, content) of every stretch of
    windows; ``before`` bytes lie between its start and its sample."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("before", pa.int32()),
                        ("sample", pa.int64()), ("content", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch["text"]):
                if len(data) < length:
                    continue
                substrings = Substrings(data)
                samples, places = cover_samples(substrings, len(data), length, sample)
                owner = np.repeat(np.arange(last - first), np.diff(offsets))[:len(samples)]
                inside = np.arange(len(samples)) + length <= offsets[owner + 1]
                new = np.append(True, (places[1:] != places[:-1]) | (owner[1:] != owner[:-1]))
                # A text's last windows would reach into the next one; they end the stretch before them.
                new[1:] |= inside[1:] != inside[:-1]
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(new))
                begins, ends = begins[inside[begins]], ends[inside[begins]]
                content = substrings.hashed(begins, ends + length - 1)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(owner[begins] + first)),
                    pa.array((begins - offsets[owner[begins]]).astype(np.int32)), pa.array((ends - begins).astype(np.int32)),
                    pa.array((places[begins].astype(np.int64) - begins).astype(np.int32)),
                    pa.array(samples[begins].view(np.int64)), pa.array(content.view(np.int64))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        found, "doc_id long, start int, windows int, before int, sample long, content long")


def compared(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare stretches within the bucket of their sample: those not ``known``
    to repeat that equal another one, and one of each kind where a bucket holds several."""
    repeated = parts.groupBy("sample").count().filter("count > 1").select("sample")
    parts = stored(parts.join(repeated, "sample", "left_semi"), "shared-stretches")
    # Two stretches with one mark would both stand in for their kind, which changes no result.
    mark = F.xxhash64("doc_id", "start")
    kinds = stored(parts.groupBy("sample", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("known").alias("known"), F.min(mark).alias("first")), "stretch-kinds")
    several = kinds.groupBy("sample").count().filter("count > 1").select("sample")
    copied = kinds.filter("copies > 1").select("sample", "content")
    chosen = kinds.join(several, "sample", "left_semi").select(
        "sample", "content", "first", (F.col("known") | (F.col("copies") > 1)).alias("known"))
    equal = parts.filter("not known").join(copied, ["sample", "content"], "left_semi")
    unequal = parts.drop("known").join(chosen, ["sample", "content"]).filter(mark == F.col("first")).drop("first")
    return equal.select("doc_id", "start", "windows"), unequal


def with_bytes(docs: DataFrame, chosen: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, windows, before, known, data): the ``chosen`` stretches with their bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("before", pa.int32()),
                        ("known", pa.bool_()), ("data", pa.binary())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(*(batch[name] for name in ("doc_id", "text", "parts"))):
                data = text.as_py().encode()
                yield pa.RecordBatch.from_pylist([
                    p | {"doc_id": doc_id.as_py(), "data": data[p["start"]:p["start"] + p["windows"] + length - 1]}
                    for p in parts.as_py()], schema=schema)

    parts = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "before", "known")).alias("parts"))
    return docs.select("doc_id", "text").join(parts, "doc_id").mapInArrow(
        found, "doc_id long, start int, windows int, before int, known boolean, data binary")


def divided(pieces: DataFrame, width: int, length: int = LENGTH) -> DataFrame:
    """Cut stretches with their bytes into stretches of at most ``width`` windows.

    The cuts lie at fixed distances from the old sample, so equal windows come
    into equal places again. The new sample is all that the windows between two
    cuts have in common. ``piece`` is the start of the stretch that was cut.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int32()), ("windows", pa.int32()),
                        ("before", pa.int32()), ("known", pa.bool_()), ("sample", pa.int64()), ("content", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch["data"]):
                rows = batch.slice(first, last - first)
                windows, before, start = (rows[name].to_numpy() for name in ("windows", "before", "start"))
                substrings = Substrings(data)
                owner = np.repeat(np.arange(len(rows)), windows)
                inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                cut = (before[owner] - inner) // width
                begins = np.flatnonzero(np.append(True, (cut[1:] != cut[:-1]) | (owner[1:] != owner[:-1])))
                sizes = np.diff(np.append(begins, len(owner)))
                owner, inner, cut = owner[begins], inner[begins], cut[begins]
                at = offsets[owner] + inner
                common = offsets[owner] + before[owner] - cut * width
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"].take(pa.array(owner)), pa.array(start[owner]), pa.array((start[owner] + inner).astype(np.int32)),
                    pa.array(sizes.astype(np.int32)), pa.array((before[owner] - inner).astype(np.int32)),
                    rows["known"].take(pa.array(owner)),
                    pa.array(substrings.hashed(common, common + length - width + 1).view(np.int64)),
                    pa.array(substrings.hashed(at, at + sizes + length - 1).view(np.int64))], schema=schema)

    return pieces.mapInArrow(found, "doc_id long, piece int, start int, windows int, before int, known boolean, "
                                    "sample long, content long")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, windows): runs of places from which ``length`` bytes also start elsewhere."""
    every = stored(stretches(docs, length).withColumn("known", F.lit(False)), "stretches")
    equal, unequal = compared(every)
    pieces = stored(with_bytes(docs, unequal, length), "unequal-stretches")
    equal_short, unequal_short = compared(divided(pieces, SHORT, length))
    inside = F.substring("data", F.col("start") - F.col("piece") + 1, F.col("windows") + length - 1)
    short = unequal_short.join(pieces.select("doc_id", F.col("start").alias("piece"), "data"), ["doc_id", "piece"])
    single = stored(divided(short.withColumn("data", inside), 1, length).select("doc_id", "start", "windows", "known", "content"),
                    "windows")
    again = single.groupBy("content").count().filter("count > 1").select("content")
    equal_single = single.filter("not known").join(again, "content", "left_semi").select("doc_id", "start", "windows")
    return equal.unionByName(equal_short).unionByName(equal_single)


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans,
    the number of runs removed, and ``kept``, the bytes that are left, joined.

    A cut may split a character, so ``kept`` is binary. Null texts count as
    empty. doc_id must be unique, as repeats are told apart by it.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                rows = []
                batch = whole.slice(at, 1000)
                for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["runs"].to_pylist()):
                    data = (text or "").encode()
                    if not runs:
                        rows.append((doc_id, len(data), 0, 0, data))
                        continue
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    np.add.at(change, [r["start"] for r in runs], 1)
                    np.add.at(change, [r["start"] + r["windows"] + length - 1 for r in runs], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    rows.append((doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    runs = repeated_starts(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark, source_dir: str) -> DataFrame:
    """What is left of every document without bytes that repeat 200 at a time."""
    cut = without_repeated_bytes(read_source(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
