"""Phrases, ranked search and toxic passages on made-up texts, against plain computations."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsmith.llm import collocations, ranked_search, toxicity
from starsmith.llm.phrase_trie import LONGEST, PhraseTrie

SCHEMA = "doc_id long, text string, lang string, term string, phrase string, query string, toxicity string, rank string"


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Invented words with common phrases, one very long text, repeated rows, odd marks, and null columns."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 4))) for _ in range(60)]
    phrases = ["New York city hall", "bric à brac", "ab cd ab cd", "one, two"]
    rows = []
    for n in range(150):
        parts = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(words) + rng.choice(["", "", "", ".", "\t", "\n", "-x", " y"])
                 for _ in range(rng.randint(0, 40))]
        rows.append((n * 3, " ".join(parts), ("en", "fr", None)[n % 3]))
    rows += [rows[5]] * 3 + [(900, None, "en"), (901, "", None), (902, " ,. ", "fr"), (903, "New York " * 4000, "en"), (None, "New York", "en")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in texts], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_collocations(texts, best):
    found, sizes = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, n in found.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= 30}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= 80 * candidates[p[i:j]]}
        scored = []
        for p in candidates.keys() - covered:
            score, cut = min((2_000_000 * n[p] // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


def test_collocations_match_plain_counts(docs, no_docs, texts):
    got = sorted(tuple(r) for r in collocations.collocations(docs, best=25).collect())
    assert got and got == plain_collocations(texts, 25)
    assert collocations.collocations(no_docs).count() == 0


def test_several_small_tries_find_the_same(docs, texts, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 2)
    few = [t for t in texts if t[0] is None or t[0] >= 900]
    got = collocations.collocations(docs.filter("doc_id is null or doc_id >= 900"))
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(few, 2_000) != []


def test_many_languages_share_the_memory_of_open_chunks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 100)
    rows = [("a b c", f"made-up {n % 40}") for n in range(200)]
    chunks = collocations.word_chunks(spark.createDataFrame(rows, "text string, lang string").coalesce(1)).collect()
    assert sum(c.n_words for c in chunks) == 600 and len(chunks) > 40


def test_phrases_are_summed_under_short_codes(docs, monkeypatch):
    store, moved = collocations._stored, []

    def noted(df, purpose, *rows, **options):
        moved.extend([df.dtypes] if purpose == "phrase-codes" else [])
        return store(df, purpose, *rows, **options)

    monkeypatch.setattr(collocations, "_stored", noted)
    collocations.collocations(docs)
    assert len(moved) == LONGEST  # one for each longer length, and the counts of all
    assert all(kind == "bigint" for columns in moved for _, kind in columns)


def test_texts_are_unpacked_a_few_at_a_time(spark, docs, monkeypatch):
    """A task would otherwise hold all chunks of a file at once."""
    store, names, read = collocations.stored, ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch"), {}

    def noted(df, purpose, **options):
        read[purpose] = {int(spark.conf.get(name)) for name in names}
        return store(df, purpose, **options)

    before = [spark.conf.get(name) for name in names]
    monkeypatch.setattr(collocations, "stored", noted)
    collocations.collocations(docs)
    assert read["word-chunks"] == {collocations.TEXTS_AT_A_TIME}
    assert read["frequent-words"] == read["phrase-codes"] == {collocations.CHUNKS_AT_A_TIME}
    assert [spark.conf.get(name) for name in names] == before


def test_stored_steps_leave_no_shuffle_files(spark):
    def left():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in files if "shuffle_" in f}

    before = left()
    assert len(collocations._stored(spark.range(100).groupBy("id").count(), "made-up").collect()) == 100
    for _ in range(100):  # Spark removes them in the background
        if not left() - before:
            break
        time.sleep(0.1)
    assert not left() - before


def test_no_phrases_need_no_python_processes(spark):
    chunks = spark.createDataFrame([(b"", 0)], "text binary, n_words long")
    none = collocations._together(iter([]), chunks)
    assert none.dtypes == [("phrase", "binary"), ("n", "bigint")] and none.count() == 0
    assert "RDD" not in none._jdf.queryExecution().executedPlan().toString()


def test_trie_follows_exactly_its_phrases():
    rng = np.random.default_rng(5)
    for words in (1, 3, 40, 900):
        phrases = {tuple(rng.integers(1, words + 1, rng.integers(1, LONGEST + 1)).tolist()) for _ in range(600)}
        phrases |= {p[:n] for p in phrases for n in range(1, len(p))}
        trie = PhraseTrie(np.array([p + (0,) * (LONGEST - len(p)) for p in phrases], dtype=np.uint64))
        text = rng.integers(0, words + 3, 3000)
        found = {(int(a), tuple(trie.phrases[trie.phrase_at[s]][:k + 1].tolist()))
                 for k, (at, state) in enumerate(trie.walk(trie.codes(np.arange(words + 3, dtype=np.uint64))[text])) for a, s in zip(at, state)}
        assert found == {(i, tuple(text[i:i + k].tolist())) for i in range(len(text)) for k in range(1, 5)
                         if i + k <= len(text) and tuple(text[i:i + k].tolist()) in phrases}


def test_trie_of_many_phrases_leaves_little_room_free():
    words = np.random.default_rng(5).zipf(1.3, (60_000, LONGEST)).astype(np.uint64) % 50_000 + 1
    trie = PhraseTrie(np.unique(words, axis=0))
    assert len(trie.base) < 2 * np.count_nonzero(trie.check >= 0)


def plain_search(texts, queries, k):
    term = re.compile(ranked_search.TERM)
    known = [(i, term.findall(lower(t))) for i, t, _ in texts if i is not None and term.search(t or "")]
    n, total = len(known), sum(len(t) for _, t in known)
    df = Counter(w for _, t in known for w in set(t))
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, terms in known:
            times, norm = Counter(terms), 75 + 25 * len(terms) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * norm))
                        for w in term.findall(lower(text)) if times[w])
            scored += [(-score, doc_id)] if score > 0 else []
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def test_search_finds_the_best_of_all_documents(spark, docs, no_docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", 700)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 5)
    rng = random.Random(2)
    queries = [(n, " ".join(rng.choice(texts)[1].split()[:rng.randint(1, 12)]) if n % 9 else "york York ab") for n in range(30)
               if (rng.seed(n), rng.choice(texts[:150])[1])]
    queries += [(None, "new city"), (3, "hall"), (77, None), (78, "unknownword"), (79, "")]
    ranked_search.write_index(docs, f"{tmp_path}/index")
    got = ranked_search.search(spark, f"{tmp_path}/index", spark.createDataFrame(queries, "item_id long, text string"), k=6)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_search(texts, queries, 6)
    ranked_search.write_index(no_docs, f"{tmp_path}/none")
    assert ranked_search.search(spark, f"{tmp_path}/none", spark.createDataFrame(queries, "item_id long, text string")).count() == 0


def test_packed_numbers_round_trip():
    numbers = np.array([0, 1, 127, 128, 2**14 - 1, 2**14, 2**31, 2**62], dtype=np.uint64)
    data, starts = ranked_search.packed_numbers(numbers)
    assert (ranked_search.unpacked_numbers(data.tobytes()) == numbers).all() and starts[-1] == len(data)


def test_maximal_segments_match_their_definition():
    """The best stretch is maximal; so is the best of what lies before it and after it, and so on."""
    def divided(scores, start, stop):
        best = max(((sum(scores[i:j]), i - j, -i) for i in range(start, stop) for j in range(i + 1, stop + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[2] - best[1]
        return [*divided(scores, start, i), (i, j, best[0]), *divided(scores, j, stop)]

    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-3.0, -1.5, -1.0, 1.25, 2.0, 4.5]) + rng.random() / 64 for _ in range(rng.randint(0, 14))]
        got = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in divided(scores, 0, len(scores))]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in divided(scores, 0, len(scores))])


def test_toxic_passages_are_found_and_clean_texts_left_alone(spark, no_docs):
    """Rude words are invented; some appear in the judged texts with endings that no labelled text has."""
    rng = random.Random(9)
    clean = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(500)]
    rude = ["grumpfkop", "blarghead", "snotzwik"]

    def text(toxic: bool, ending: str = "") -> str:
        words = rng.choices(clean, k=rng.randint(20, 200))
        for _ in range(4 * toxic):
            words.insert(len(words) // 2, rng.choice(rude) + ending)
        return " ".join(words)

    labelled = [(text(n % 6 == 0), int(n % 6 == 0)) for n in range(900)] + [(None, 0), ("", 1), ("odd", None), ("odd", 7)]
    model = toxicity.fitted(spark.createDataFrame(labelled, "text string, toxic int"))
    judged = [(n, text(n % 2 == 0, "ling"), None, *"abcde") for n in range(60)] + [(60, None, None, *"abcde"), (61, "", None, *"abcde")]
    rows = toxicity.with_toxic_passages(spark.createDataFrame(judged, SCHEMA), model).collect()
    assert len(rows) == 62 and rows[0].term == "a"
    right = sum((r.toxicity >= 0.5) == (r.doc_id % 2 == 0) for r in rows if r.doc_id < 60)
    assert right >= 57
    for r in rows:
        assert 0 <= r.toxicity <= 1 and (r.text or r.toxicity < 0.5)
        for p in r.toxic_passages:
            assert any(word in r.text[p.start:p.stop] for word in rude) or r.doc_id % 2
    assert toxicity.with_toxic_passages(no_docs, model).count() == 0
    none = toxicity.fitted(spark.createDataFrame([], "text string, toxic int"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.with_toxic_passages(spark.createDataFrame(judged, SCHEMA), none).collect())
