"""Packing documents into training sequences of a fixed length.

How well pieces pack depends on their lengths alone, and there are only as many
different lengths as a sequence has tokens. So the plan is made from the count
of pieces of each length, a table whose size the sequence length bounds, however
many documents there are. Pieces above a third of a sequence come first, at most
two together: the longest is matched with the longest that still fits. Smaller
pieces then go, largest first, where they leave the smallest gap. The plan says
how often each combination of lengths is used; the n-th piece of a length takes
the n-th place for it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.stored import stored, stored_in_order, with_rank
from starsmith.llm.tokens import default_tokenizer, encoder
from starsmith.sources.tables import read_source

CAPACITY = 1024
END_ID = 2


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and the
    checksum of its ids. A document is its ids and ``end_id``; only one longer
    than ``capacity`` is cut, and then its first piece is the shorter one. A
    null text is an empty document."""
    end = end_id.to_bytes(4, "little")

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + end
                total = len(ids) // 4
                start, stop, nth = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    rows.append((doc_id, nth, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop, nth = stop, stop + capacity, nth + 1
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that fit ``capacity``, each with the number of
    sequences that use it. ``counts`` gives the number of pieces per length."""
    left = Counter({n: c for n, c in counts.items() if c})
    large = sorted(n for n in left if 3 * n > capacity)
    open_: dict[int, Counter] = defaultdict(Counter)  # by free tokens: combinations and how many there are

    while large:
        n = large[-1]
        fits = bisect_left(large, capacity - n + 1)
        mate = large[fits - 1] if fits else None
        if mate == n:
            used = left[n] // 2
            combination, taken = (n, n), {n: 2 * used}
        elif mate is not None:
            used = min(left[n], left[mate])
            combination, taken = (n, mate), {n: used, mate: used}
        if mate is None or not used:
            used, combination, taken = left[n], (n,), {n: left[n]}
            if mate == n and len(large) > 1:  # a single one is left; the next smaller ones fit too
                mate = large[-2]
                combination, taken = (n, mate), {n: 1, mate: 1}
                used = 1
        open_[capacity - sum(combination)][combination] += used
        for m, count in taken.items():
            left[m] -= count
            if not left[m]:
                large.remove(m)

    for n in sorted((n for n in left if left[n] and 3 * n <= capacity), reverse=True):
        count = left[n]
        while count:
            gap = min((g for g in open_ if g >= n), default=None)
            if gap is None:
                each = capacity // n
                full, rest = divmod(count, each)
                if full:
                    open_[capacity - each * n][(n,) * each] += full
                if rest:
                    open_[capacity - rest * n][(n,) * rest] += 1
                break
            combination, there = next(iter(open_[gap].items()))
            # As many of this length as the gap takes, in as many such sequences as they fill.
            each = min(gap // n, count)
            used = min(there, count // each)
            if there == used:
                del open_[gap][combination]
                if not open_[gap]:
                    del open_[gap]
            else:
                open_[gap][combination] -= used
            open_[gap - each * n][(*combination, *(n,) * each)] += used
            count -= used * each
    return [(combination, count) for gap in sorted(open_) for combination, count in open_[gap].items()]


def places_by_length(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, runs of places in order: the first place's number, the
    number of sequences in the run, its first sequence, and the offset there."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: Counter = Counter()
    first = 0
    for combination, count in plan:
        offset = 0
        for n in combination:
            runs[n].append((used[n], count, first, offset))
            used[n] += count
            offset += n
        first += count
    return runs


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and its ``offset`` in
    that sequence. Rows that repeat are packed each for itself."""
    order = [F.col("length"), F.col("doc_id"), F.col("piece")]
    # Stored first: sorting by range reads its input twice, and would encode every text twice.
    cut = stored(pieces(docs, tokenizer, capacity, end_id), "pieces")
    ranked = with_rank(stored_in_order(cut, order, "pieces-by-length"), "_nth", ["length"])
    counts = {n: c for n, c in ranked.groupBy("length").count().collect()}  # at most one row per length
    runs = places_by_length(packing_plan(counts, capacity))
    table = [(n, first, count, sequence, offset) for n, each in runs.items() for first, count, sequence, offset in each]
    places = docs.sparkSession.createDataFrame(
        pd.DataFrame(table, columns=["n", "first", "count", "sequence", "offset"]).astype("int64"),
        "n long, first long, count long, sequence long, offset long")
    # One row per length with its runs in order; a piece looks its own up by a search of that array.
    by_length = places.groupBy("n").agg(F.array_sort(F.collect_list(F.struct("first", "sequence", "offset"))).alias("_runs"))
    joined = ranked.join(F.broadcast(by_length), F.col("length") == F.col("n"))
    run = F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_nth")), -1)
    return joined.withColumn("_run", run).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_run.sequence") + F.col("_nth") - F.col("_run.first")).alias("sequence_id"), F.col("_run.offset").alias("offset"))


def packed_documents(spark, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(read_source(spark, source_dir, "documents"), default_tokenizer())
