"""Removing passages that repeat, by spans of consecutive sentences.

From every sentence on, the next ones are taken together until they have enough
words, and hashed; so are those before every sentence, which reach to the end of a
repeated passage. Equal spans are joined over all documents. The first place of
each, by doc_id and position, stays; everywhere else its sentences are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.llm.stored import stored
from starsmith.sources.tables import read_source

#: A span has two sentences or more and this many words, or one very long sentence.
SPAN_WORDS = 20
LONG_SENTENCE = 40

#: A sentence with its end marks and the space after it; the pieces add up to the text.
SENTENCE = re.compile(r"[^.!?\n]+(?:[.!?\n]+\s*)?|[.!?\n]+\s*")


def shortest_runs(sizes: list[int]) -> list[tuple[int, int]]:
    """For every sentence, by number of words, the shortest run from it on that is long enough: first and last + 1."""
    runs, stop, words = [], 0, 0
    for start in range(len(sizes)):
        while stop < len(sizes) and not (words >= SPAN_WORDS and stop - start > 1 or words >= LONG_SENTENCE):
            words += sizes[stop]
            stop += 1
        if words < SPAN_WORDS or (stop - start < 2 and words < LONG_SENTENCE):
            break  # what is left at the end of the text is too short
        runs.append((start, stop))
        words -= sizes[start]
    return runs


def span_digests(text: str | None) -> list[tuple[int, int, bytes]]:
    """First sentence, number of sentences and digest of every span of a text:
    the shortest from each sentence on, and the shortest up to each."""
    from xxhash import xxh3_128_digest

    sentences = [" ".join(s.split()) for s in SENTENCE.findall(text or "")]
    sizes = [s.count(" ") + 1 if s else 0 for s in sentences]
    n = len(sizes)
    runs = {*shortest_runs(sizes), *((n - stop, n - start) for start, stop in shortest_runs(sizes[::-1]))}
    return [(start, stop - start, xxh3_128_digest(" ".join(sentences[start:stop]).encode())) for start, stop in runs]


def spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, size, digest) of every span; ``text_key`` tells texts under one doc_id apart."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("digest", pa.binary())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, k, *s) for d, k, t in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))) for s in span_digests(t)]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        found, "doc_id long, text_key long, start int, size int, digest binary")


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated spans cut from ``text``, ``n_chars`` counted anew
    if there, and ``n_removed``, the sentences cut. Null texts stay null. Equal
    rows are cut alike; different texts under one doc_id, or under none, are
    documents of their own."""
    all_spans = spans(docs)
    place = F.struct("doc_id", "text_key", "start")
    firsts = all_spans.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so that the join reads both sides freshly dealt and can split a passage that very many texts share.
    repeated = stored(firsts.filter("n > 1").select("digest", "first"), "repeated-spans")
    again = all_spans.join(repeated, "digest").filter(place > F.col("first"))
    # At most two entries per sentence of the document.
    cut = again.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    # The row travels as one value, so that its columns can have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))

    # Java's pattern is the same as Python's but for white space beyond ASCII, which (?U) adds.
    sentences = F.regexp_extract_all("row.text", F.lit("(?U)" + SENTENCE.pattern), F.lit(0))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    marked = rows.join(cut, same, "left").select("row", F.when(F.col("spans").isNotNull(), covered).alias("cut"))
    kept = F.filter(sentences, lambda s, i: ~F.array_contains("cut", i))
    changed = marked.select("row", "cut", F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "")).alias("left"))
    new = {"text": F.col("left"), "n_chars": F.when(F.col("row.n_chars").isNotNull(), F.length("left").cast("long"))
           if "n_chars" in docs.columns else None}
    return changed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "n_removed"],
                          F.coalesce(F.size("cut"), F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return without_repeated_spans(read_source(spark, source_dir, "documents"))
