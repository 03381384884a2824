"""Ranked search over an inverted index, skipping lists and blocks that can't matter.

``write_index`` divides documents into shards of bounded size and stores, for
every shard and term, the documents that hold the term, in compressed blocks.
Each block names its largest term count and its shortest document, so the most
that any document in it can score for the term is known without reading it.

``search`` takes every query to every shard. It reads the lists of the most
telling terms whole. As soon as the other lists together can't lift a new document
among the best, they only serve to complete documents already found, and of those
blocks are read only where a document could still get in. The best of each shard
are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.llm.stored import new_folder, stored
from starsmith.llm.words import split_words
from starsmith.sources.tables import read_source

#: Terms are runs of digits, letters and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A shard is closed once its texts have so many terms; its last text may reach beyond.
SHARD_TERMS = 1_000_000
BLOCK_DOCS = 128
BEST = 20
#: Queries that one task takes through a shard.
QUERIES_AT_ONCE = 1_000

_PLAIN = bytes(ord(" ") if b < 0x80 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
_BLOCK = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("block", pa.int64()), ("n_docs", pa.int64()),
                    ("n_terms", pa.int64()), ("last", pa.int64()), ("most", pa.int64()), ("shortest", pa.int64()),
                    ("first_doc_id", pa.int64()), ("postings", pa.binary())])
_BLOCK_DDL = ("shard long, term string, block long, n_docs long, n_terms long, last long, most long, shortest long, "
              "first_doc_id long, postings binary")


def numbered_terms(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The terms of a text, A to Z in lower case, as their numbers in ``vocabulary``."""
    parts = [np.fromiter(map(vocabulary.__getitem__, terms), dtype=np.int32, count=len(terms))
             for terms in split_words((text or "").encode().translate(_PLAIN))]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)


def packed_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from 0 on in as few bytes as each needs, seven bits a byte,
    and where each begins, with the end of the last one."""
    numbers = numbers.astype(np.uint64)
    sizes = np.ones(len(numbers), dtype=np.int64)
    for bits in range(7, 64, 7):
        more = numbers >> np.uint64(bits) > 0
        if not more.any():
            break
        sizes += more
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], dtype=np.uint8)
    for nth in range(int(sizes.max(initial=0))):
        here = np.flatnonzero(sizes > nth)
        follows = (sizes[here] > nth + 1).astype(np.uint8) << 7
        out[starts[here] + nth] = (numbers[here] >> np.uint64(7 * nth) & np.uint64(127)).astype(np.uint8) | follows
    return out, starts


def unpacked_numbers(data: bytes) -> np.ndarray:
    """The numbers back."""
    parts = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero(parts < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    places = np.arange(len(parts)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((parts & 127).astype(np.int64) << (7 * places), starts)


def _shard_blocks(shard: int, vocabulary: dict[bytes, int], doc_ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """All blocks of a shard: per term, its documents in order of doc_id. The
    row without a term holds the shard's numbers of documents and terms."""
    order = np.argsort(np.array(doc_ids, dtype=np.int64), kind="stable")
    ids, sizes = np.array(doc_ids, dtype=np.int64)[order], np.array([len(t) for t in texts], dtype=np.int64)
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.arange(len(order))
    pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * len(order) + np.repeat(numbers, sizes), return_counts=True)
    terms, docs, lengths = pairs // len(order), pairs % len(order), sizes[order]
    at = np.arange(len(pairs))
    list_starts = np.flatnonzero(np.diff(terms, prepend=-1))
    place = at - np.repeat(list_starts, np.diff(np.append(list_starts, len(pairs))))
    starts = np.flatnonzero(place % BLOCK_DOCS == 0)
    stops = np.append(starts[1:], len(pairs))

    first = place % BLOCK_DOCS == 0
    gaps = np.where(first, docs, np.diff(docs, prepend=0))
    id_gaps = np.where(first, 0, np.diff(ids[docs].view(np.uint64), prepend=np.uint64(0)).view(np.int64))
    data, offsets = packed_numbers(np.stack([gaps, id_gaps, counts, lengths[docs]], axis=1).reshape(-1))
    bounds = offsets[4 * np.append(starts, len(pairs))].astype(np.int64)
    postings = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.binary())
    names = pa.array(list(vocabulary), pa.binary()).cast(pa.string()).take(pa.array(terms[starts]))
    n = len(starts)
    blocks = pa.RecordBatch.from_arrays([
        pa.array(np.full(n, shard)), names, pa.array(place[starts] // BLOCK_DOCS), pa.array(stops - starts), pa.nulls(n, pa.int64()),
        pa.array(docs[stops - 1]), pa.array(np.maximum.reduceat(counts, starts)), pa.array(np.minimum.reduceat(lengths[docs], starts)),
        pa.array(ids[docs[starts]]), postings], schema=_BLOCK)
    total = pa.RecordBatch.from_pylist([{"shard": shard, "n_docs": len(order), "n_terms": int(sizes.sum())}], schema=_BLOCK)
    return pa.concat_batches([blocks, total])


def write_index(docs: DataFrame, path: str) -> None:
    """Index ``docs`` (doc_id, text) under ``path``. Texts without a term, null
    ones and documents without a doc_id are left out. Rows that share a doc_id
    are documents of their own."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shards = TaskContext.get().partitionId() << 32, count()
        fresh = lambda: defaultdict(count().__next__)
        vocabulary, doc_ids, texts, size = fresh(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                terms = numbered_terms(text, vocabulary)
                if len(terms):
                    doc_ids.append(doc_id)
                    texts.append(terms)
                    size += len(terms)
                if size >= SHARD_TERMS:
                    yield _shard_blocks(task + next(shards), vocabulary, doc_ids, texts)
                    vocabulary, doc_ids, texts, size = fresh(), [], [], 0
        if doc_ids:
            yield _shard_blocks(task + next(shards), vocabulary, doc_ids, texts)

    docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(blocks, _BLOCK_DDL).write.parquet(path)


class _PostingList:
    """One term's blocks in a shard, decoded when first needed."""

    def __init__(self, blocks: list[dict], n: int, total: int):
        self._blocks = sorted(blocks, key=lambda b: b["block"])
        self._docs, self._terms = n, total
        self._read: dict[int, tuple[np.ndarray, ...]] = {}
        self.last = np.array([b["last"] for b in self._blocks])
        #: The most that a document of each block can have from this term.
        self.bounds = self._impact(np.array([b["most"] for b in self._blocks]), np.array([b["shortest"] for b in self._blocks]))
        self.bound = int(self.bounds.max())

    def _impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        norm = 100 - 25 + 25 * length * self._docs // self._terms
        return 1_000_000_000 * times // (1000 * times + 12 * norm)

    def block(self, nth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers, doc_ids and impacts of a block's documents."""
        if nth not in self._read:
            gaps, id_gaps, times, lengths = unpacked_numbers(self._blocks[nth]["postings"]).reshape(-1, 4).T
            self._read[nth] = np.cumsum(gaps), self._blocks[nth]["first_doc_id"] + np.cumsum(id_gaps), self._impact(times, lengths)
        return self._read[nth]


def best_in_shard(query: list[tuple[int, _PostingList]], n_docs: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` documents with the highest scores above 0, as (doc_id, score);
    equal ones by doc_id. ``query`` has a weight for each list."""
    query = sorted(((w, p) for w, p in query if w > 0), key=lambda q: -q[0] * q[1].bound)
    left = np.append(np.cumsum([w * p.bound for w, p in query][::-1])[::-1], 0)
    scores, doc_ids = np.zeros(n_docs, dtype=np.int64), np.zeros(n_docs, dtype=np.int64)

    def add(weight: int, postings: _PostingList, blocks: np.ndarray) -> None:
        for nth in blocks:
            numbers, ids, impacts = postings.block(int(nth))
            scores[numbers] += weight * impacts
            doc_ids[numbers] = ids

    def least(found: np.ndarray) -> int:
        return int(np.partition(found, len(found) - k)[len(found) - k]) if len(found) >= k else 0

    nth, limit = 0, 0
    while nth < len(query) and left[nth] >= max(limit, 1):  # essential lists: they alone can bring in a new document
        add(*query[nth], np.arange(len(query[nth][1].last)))
        nth, limit = nth + 1, least(scores)
    found = np.flatnonzero(scores)
    for at in range(nth, len(query)):
        weight, postings = query[at]
        found = found[scores[found] + left[at] >= limit]
        block = np.searchsorted(postings.last, found)
        inside = block < len(postings.last)
        most = np.where(inside, weight * postings.bounds[np.minimum(block, len(postings.last) - 1)], 0)
        hopeful = scores[found] + most + left[at + 1] >= limit
        found, block = found[hopeful], block[hopeful & inside]
        add(weight, postings, np.unique(block))
        limit = max(limit, least(scores[found]))
    # Others of a block that was read have part of their score only, too little to get in.
    best = found[np.lexsort((doc_ids[found], -scores[found]))][:k]
    return [(int(doc_ids[n]), int(scores[n])) for n in best if scores[n] > 0]


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """(``key``, term, times) of ``queries`` with a text."""
    terms = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0))
    return queries.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("times"))


def term_weight(n_docs: int, df: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * df + 1))).cast("long")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each row of
    ``queries`` (item_id, text): item_id, rank from 1, doc_id and score. Queries
    without a known term get no row; rows that share an item_id are queries of their own."""
    index = spark.read.parquet(path)
    n_docs, n_terms = index.filter("term is null").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    numbered = stored(queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    wanted = stored(query_terms(numbered, "query"), "query-terms")
    blocks = index.filter("term is not null")
    asked = wanted.select("term").distinct()
    frequency = blocks.join(asked, "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    groups = max(1, -(-numbered.count() // QUERIES_AT_ONCE))
    weighted = wanted.join(frequency, "term").select(
        "term", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("part"), "query", (F.col("times") * term_weight(n_docs or 0, F.col("df"))).alias("w"))
    by_term = stored(weighted.groupBy("part", "term").agg(F.collect_list(F.struct("query", "w")).alias("asked")), "weighted-terms")
    # The queries of a term travel with its first block only.
    matched = blocks.join(by_term, "term").withColumn("asked", F.when(F.col("block") == 0, F.col("asked"))).select(
        "shard", "part", "term", "block", "last", "most", "shortest", "first_doc_id", "postings", "asked")

    def searched(shard: pa.Table) -> pa.Table:
        lists, asked = defaultdict(list), defaultdict(list)
        for row in shard.to_pylist():
            lists[row["term"]].append(row)
            for q in row["asked"] or []:
                asked[q["query"]].append((q["w"], row["term"]))
        postings = {term: _PostingList(rows, n_docs, n_terms) for term, rows in lists.items()}
        size = max(int(p.last[-1]) for p in postings.values()) + 1
        rows = [(query, *hit) for query, terms in asked.items()
                for hit in best_in_shard([(w, postings[t]) for w, t in terms], size, k)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], names=["query", "doc_id", "score"])

    hits = matched.groupBy("shard", "part").applyInArrow(searched, "query long, doc_id long, score long")
    # Spark keeps the first k of each task before it moves any.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    path = new_folder(spark, "text-index")
    write_index(read_source(spark, source_dir, "documents"), path)
    return search(spark, path, read_source(spark, source_dir, "benchmark"))
