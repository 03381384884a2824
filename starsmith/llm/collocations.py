"""Phrases whose parts stick together, per language.

Texts are stored once as word numbers. A phrase can only be frequent if its first
words and its last words are, so candidates grow word by word: double-array tries
of the frequent phrases of one length are sent to all tasks, which follow every
position of their texts at once and name what stands where two frequent phrases
overlap. What is named often enough in all enters the next tries.

Tries of all candidates then count each length in every text by the states that
its positions reach. A trie holds a bounded number of phrases; more phrases take
more tries, one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.llm.phrase_trie import LONGEST, PhraseTrie
from starsmith.llm.stored import stored
from starsmith.llm.words import split_words
from starsmith.sources.tables import read_source

#: Fewest occurrences of a phrase.
LEAST = 30
#: A phrase goes if a longer one around it has this many per cent of its occurrences.
COVERED = 80
BEST = 2_000
NO_LANGUAGE = "und"
#: Phrases in one trie: some 20 MB sent to each task at a time.
TRIE_PHRASES = 1_000_000
CHUNK_WORDS = 400_000
#: Texts, and chunks of some megabytes, that go to Python together.
TEXTS_AT_A_TIME, CHUNKS_AT_A_TIME, PHRASES_AT_A_TIME = 8, 1, 20_000
#: Rows that go to Python together, and rows that Spark unpacks together from Parquet files.
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"
#: Lets shuffle files go as soon as the job that wrote them has ended.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Ends a piece of text. No UTF-8 text has this byte.
_END = b"\xff"
_PLAIN = bytearray(range(256)).lower().translate(bytes(
    _END[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else ord(" ") if b == 0x09 else b for b in range(256)))
_CHUNK = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("text", pa.binary()), ("keys", pa.binary()),
                    ("words", pa.list_(pa.string()))])


def _stored(df: DataFrame, purpose: str, rows: int = CHUNKS_AT_A_TIME, **options: str) -> DataFrame:
    """``df`` stored with Parquet ``options``, while ``rows`` at a time are read and go to Python.
    Its shuffle files go at once, as the stored rows replace them."""
    conf = df.sparkSession.conf
    settings = {**dict.fromkeys(_BATCH_ROWS, rows), _CLEAN_UP: True}
    chosen = {name: conf.get(name) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        return stored(df, purpose, **options)
    finally:
        for name, value in chosen.items():
            conf.set(name, value)


def word_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang) as chunks of whole texts of one language: ``text``, the
    number of each word among the chunk's ``words``, with 0 between pieces, and
    ``keys``, 64 bits that stand for each of the words in this language."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        def fresh() -> tuple[dict[bytes, int], list[np.ndarray]]:
            numbers: dict[bytes, int] = defaultdict(count().__next__)
            numbers[_END]
            return numbers, []

        open_chunks = defaultdict(fresh)
        sizes: dict[str, int] = defaultdict(int)

        def closed(lang: str) -> pa.RecordBatch:
            numbers, texts = open_chunks.pop(lang)
            text, words = np.concatenate(texts), list(numbers)[1:]
            prefix = f"{lang}\0".encode()
            keys = np.array([0, *(xxh3_64_intdigest(prefix + w) or 1 for w in words)], dtype=np.uint64)
            del sizes[lang]
            row = {"lang": lang, "n_words": int(np.count_nonzero(text)), "text": text.tobytes(), "keys": keys.tobytes(),
                   "words": [w.decode() for w in words]}
            return pa.RecordBatch.from_pylist([row], schema=_CHUNK)

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                lang = NO_LANGUAGE if lang is None else lang
                numbers, texts = open_chunks[lang]
                sizes[lang] += 1
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""  # one text at a time leaves Arrow's memory
                for words in split_words(raw.translate(_PLAIN).replace(_END, b" " + _END + b" ")):
                    texts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                    sizes[lang] += len(words)
                texts.append(np.zeros(1, dtype=np.int32))
                if sum(sizes.values()) >= CHUNK_WORDS:  # of all languages, so that many of them take no more memory
                    yield closed(max(sizes, key=sizes.__getitem__))
        for lang in list(open_chunks):
            yield closed(lang)

    return docs.select("text", "lang").mapInArrow(chunks, "lang string, n_words long, text binary, keys binary, words array<string>")


def _word_counts(chunks: DataFrame) -> DataFrame:
    """(lang, word, phrase, n) of every word; ``phrase`` is its key."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, keys, words in zip(*(batch[c] for c in ("lang", "text", "keys", "words"))):
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                n = np.bincount(np.frombuffer(text.as_buffer(), np.int32), minlength=len(keys))[1:]
                yield from _in_parts(pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(n)), words.values, _joined(keys[1:].reshape(-1, 1)), pa.array(n)], names=["lang", "word", "phrase", "n"]))

    rows = chunks.select("lang", "text", "keys", "words").mapInArrow(counted, "lang string, word string, phrase binary, n long")
    return rows.groupBy("lang", "word", "phrase").agg(F.sum("n").alias("n"))


def _in_parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``rows`` in small batches, as Spark keeps a whole one outside its heap."""
    return (rows.slice(start, PHRASES_AT_A_TIME) for start in range(0, rows.num_rows, PHRASES_AT_A_TIME))


def _joined(keys: np.ndarray) -> pa.Array:
    """Rows of word keys as the bytes that stand for phrases."""
    width = keys.shape[1] * 8
    ends = np.arange(len(keys) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys))])


def _tries(phrases: DataFrame) -> Iterator[tuple[Broadcast, Broadcast, bool]]:
    """Tries that together hold ``phrases``, one at a time, with what spells its
    phrases (these and their words), and whether it is the only one."""
    send = phrases.sparkSession.sparkContext.broadcast
    blocks = -(-phrases.count() // TRIE_PHRASES)
    for block in range(blocks):
        rows = phrases.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).select("phrase").toArrow()["phrase"].to_pylist()
        keys = np.frombuffer(b"".join(p.ljust(8 * LONGEST, b"\0") for p in rows), np.uint64).reshape(-1, LONGEST)
        trie = PhraseTrie(keys)
        yield send(trie.without_phrases()), send((trie.phrases, trie.words)), blocks == 1


def _followed(chunks: DataFrame, trie: Broadcast, spelling: Broadcast, found, least: int = 1) -> DataFrame:
    """(phrase, n) of what ``found(trie, text, codes)`` finds ``least`` times or more in all chunks.

    It gives rows of the trie's phrases, the numbers of the words that follow them
    (0: none) and counts. These are summed under short codes, as most of what moves
    is rare: a phrase's row and its next word's code in the trie share 64 bits. Only
    a word that the trie lacks goes by its key. What is left is then spelt out.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, keys in zip(batch["text"], batch["keys"]):
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                codes = trie.value.codes(keys)
                rows, following, n = found(trie.value, np.frombuffer(text.as_buffer(), np.int32), codes)
                code = codes[following]
                unknown = np.where(code < 0, keys[following], np.uint64(0)).view(np.int64)
                yield from _in_parts(pa.RecordBatch.from_arrays(
                    [pa.array(rows.astype(np.int64) << 32 | code + 1), pa.array(unknown), pa.array(n, pa.int64())], names=["code", "unknown", "n"]))

    def spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (known, words), code, unknown = spelling.value, batch["code"].to_numpy(), batch["unknown"].to_numpy().view(np.uint64)
            phrases, word = np.pad(known[code >> 32], ((0, 0), (0, 1))), (code & 0xFFFFFFFF) - 1
            phrases[np.arange(len(phrases)), (phrases != 0).sum(axis=1)] = np.where(word < 0, unknown, words[word])
            ends = np.append(0, np.cumsum(8 * (phrases != 0).sum(axis=1))).astype(np.int32)
            joined = pa.Array.from_buffers(pa.binary(), len(phrases), [None, pa.py_buffer(ends), pa.py_buffer(phrases[phrases != 0])])
            yield pa.RecordBatch.from_arrays([joined, batch["n"]], names=["phrase", "n"])

    counted = chunks.select("text", "keys").mapInArrow(each, "code long, unknown long, n long").groupBy("code", "unknown").agg(F.sum("n").alias("n"))
    codes = _stored(counted.filter(F.col("n") >= least), "phrase-codes")
    trie.unpersist()
    return codes.mapInArrow(spelt, "phrase binary, n long")


def longer_phrases(chunks: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """(phrase, n) of the frequent phrases of ``length`` + 1 words, from all those of ``length``."""

    def jobs() -> Iterator[DataFrame]:
        for trie, spelling, only_one in _tries(phrases):
            def overlaps(known: PhraseTrie, text: np.ndarray, codes: np.ndarray, only_one: bool = only_one) -> tuple[np.ndarray, ...]:
                *_, (at, state) = (step for _, step in zip(range(length), known.walk(codes[text])))
                following = np.append(text, np.zeros(LONGEST, np.int32))[at + length]
                right = following > 0
                if only_one:  # then the words from the second on must be one of its phrases, too
                    here = np.zeros(len(text) + 1, dtype=bool)
                    here[at] = True
                    right &= here[at + 1]
                pairs, n = np.unique(state[right].astype(np.int64) << 32 | following[right], return_counts=True)
                return known.phrase_at[pairs >> 32], pairs & 0xFFFFFFFF, n

            yield _followed(chunks, trie, spelling, overlaps, LEAST)

    return _together(jobs(), chunks)


def _together(parts: Iterator[DataFrame], chunks: DataFrame) -> DataFrame:
    """The counts of all tries. Each phrase starts in one of them only."""
    none = chunks.select(F.col("text").alias("phrase"), F.col("n_words").alias("n")).limit(0)  # needs no Python processes of its own
    return reduce(DataFrame.unionByName, parts, none)


def phrase_counts(chunks: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, n): how often each of ``phrases`` occurs in ``chunks``, overlaps included."""

    def reached(known: PhraseTrie, text: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        found = np.concatenate([known.phrase_at[state] for _, state in known.walk(codes[text])])
        ends, n = np.unique(found[found >= 0], return_counts=True)
        return ends, np.zeros(len(ends), np.int64), n

    return _together((_followed(chunks, trie, spelling, reached) for trie, spelling, _ in _tries(phrases)), chunks)


def _size(phrase: str) -> Column:
    return (F.octet_length(phrase) / 8).cast("int")


def _part(phrase: str, start: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``start`` on, counted from 0."""
    return F.substring(F.col(phrase), start * 8 + 1, size * 8)


def cohesion(counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) for each phrase of two words or more of ``counts``
    (phrase, n): its weakest cut into a part found l times and one found r times."""
    n = counts.select(F.col("phrase").alias("part"), F.col("n").alias("found"))
    cuts = counts.filter(_size("phrase") > 1).select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), _size("phrase") - 1)).alias("cut"))
    sides = cuts.withColumns({"left": _part("phrase", F.lit(0), F.col("cut")), "right": _part("phrase", F.col("cut"), _size("phrase") - F.col("cut"))})
    both = sides.join(n.withColumnsRenamed({"part": "left", "found": "l"}), "left").join(n.withColumnsRenamed({"part": "right", "found": "r"}), "right")
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    weakest = both.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))
    return weakest.select("phrase", "a", "w.l", "w.r", "w.score")


def covered_phrases(counts: DataFrame) -> DataFrame:
    """The phrases that mostly occur inside one and the same longer phrase of ``counts``."""
    longer = counts.filter(_size("phrase") > 2).select(F.col("n").alias("around"), "phrase", F.explode(F.sequence(F.lit(2), _size("phrase") - 1)).alias("size"))
    placed = longer.select("around", "phrase", "size", F.explode(F.sequence(F.lit(0), _size("phrase") - F.col("size"))).alias("start"))
    inside = placed.select(_part("phrase", F.col("start"), F.col("size")).alias("phrase"), "around").groupBy("phrase").agg(F.max("around").alias("around"))
    share = F.expr(f"100 * cast(around as decimal(20, 0)) >= {COVERED} * cast(n as decimal(20, 0))")
    return inside.join(counts, "phrase").filter(share).select("phrase")


def collocations(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of each language in ``docs`` (text, lang).

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two
    parts of its weakest cut), n (the language's words) and score. A null text is
    empty and a null language is ``und``. Repeated rows count as often as they
    occur. Two words of one language share a key once in about 2**64 pairs.
    """
    # A page is unpacked outside the heap as a whole, so each holds one chunk.
    chunks = _stored(word_chunks(docs), "word-chunks", TEXTS_AT_A_TIME, **{"parquet.page.row.count.limit": "1"})
    words = _stored(_word_counts(chunks).filter(F.col("n") >= LEAST), "frequent-words")
    frequent = [words.select("phrase", "n")]
    for length in range(1, LONGEST):
        frequent.append(_stored(longer_phrases(chunks, frequent[-1], length), "frequent-phrases", PHRASES_AT_A_TIME))
    counts = _stored(phrase_counts(chunks, reduce(DataFrame.unionByName, frequent)), "phrase-counts", PHRASES_AT_A_TIME)

    kept = cohesion(counts).join(covered_phrases(counts), "phrase", "left_anti")
    keys = kept.select("*", F.posexplode(F.transform(F.sequence(F.lit(0), _size("phrase") - 1), lambda i: _part("phrase", i, F.lit(1)))).alias("at", "key"))
    spelt = keys.join(words.select(F.col("phrase").alias("key"), "lang", "word"), "key").groupBy("phrase", "lang", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("words"))
    sizes = chunks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "words")
    ranked = spelt.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of all documents whose words belong together most."""
    return collocations(read_source(spark, source_dir, "documents"))
