"""Toxic passages: the stretches of a text whose words speak most for toxicity.

Every word has a log-odds: how much more often documents with it are labelled
toxic than others. It is learnt for the beginnings of words, each drawn towards
the one a letter shorter by a Dirichlet prior, so that rare and unseen forms take
after their stem. One linear scan then finds all maximal scoring segments of a
text: those that neither grow nor shrink without losing score.

Long clean texts hold some high segments by chance. The largest score that n clean
words reach follows an extreme-value law, which gives each segment the number of
segments as high that chance would put in its text. Segments beyond chance are the
toxic passages, and their joint surprise gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsmith.llm.stored import stored
from starsmith.sources.tables import read_source

#: Letters, digits and signs of ASCII aside, everything else counts as a letter.
WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Longest beginning of a word that has a log-odds of its own.
STEM = 8
#: Documents that a beginning must occur in, and the prior's weight in documents.
FEWEST_DOCS, PRIOR_DOCS = 5, 4.0
#: Taken from every word's log-odds, so that clean stretches lose score.
DRIFT = 1.0
#: About so many labelled documents set the model, however many there are.
FIT_DOCS = 50_000
#: A passage is toxic if chance puts fewer segments like it in its text.
CHANCE = 0.05
#: Characters looked at at a time.
BLOCK = 1 << 20

_PASSAGE = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("surprise", pa.float64())])


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the beginnings of words, the extreme-value law of clean text
    (``decay`` and ``rate``), and how a document's surprise becomes its score."""

    odds: dict[str, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0


class _WordScores(dict):
    """Scores of the words seen so far; a new word takes that of its longest known beginning."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self._odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        known = (self._odds.get(word[:n]) for n in range(min(len(word), STEM), 0, -1))
        score = self[word] = next((s for s in known if s is not None), 0.0) - DRIFT
        return score


def _blocks(text: str) -> Iterator[tuple[int, str]]:
    """``text`` in lower case in parts of bounded size, each with its place; no word is cut."""
    start = 0
    while start < len(text):
        stop = start + BLOCK
        while stop < len(text) and WORD.match(text[stop]) and WORD.match(text[stop - 1]):
            stop += 1
        # A few capitals have two lower-case characters; only those that keep their length are lowered, so places hold.
        part = text[start:stop]
        low = part.lower()
        yield start, low if len(low) == len(part) else "".join(c.lower() if len(c.lower()) == 1 else c for c in part)
        start = stop


def word_scores(text: str | None, scores: dict[str, float]) -> np.ndarray:
    parts = [np.fromiter(map(scores.__getitem__, WORD.findall(part)), dtype=np.float64) for _, part in _blocks(text or "")]
    return np.concatenate(parts) if parts else np.zeros(0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as first word, last word + 1, and score.

    Goes over the words with a positive score once. Each found segment keeps the
    nearest earlier one that starts from a lower running total, so a search for a
    segment to merge with passes no segment twice.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, total before, total after, the one to look at next
    for at in np.flatnonzero(scores > 0).tolist():
        start, stop, before, after = at, at + 1, totals[at], totals[at + 1]
        while True:
            earlier = len(found) - 1
            while earlier >= 0 and found[earlier][2] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= after:
                break
            start, before = found[earlier][0], found[earlier][2]
            del found[earlier:]
        found.append((start, stop, before, after, earlier))
    return [(start, stop, float(after - before)) for start, stop, before, after, _ in found]


def _places(text: str, words: Sequence[int]) -> dict[int, tuple[int, int]]:
    """Where the words of these numbers begin and end in ``text``."""
    wanted, places, nth = set(words), {}, 0
    for start, part in _blocks(text):
        for match in WORD.finditer(part):
            if nth in wanted:
                places[nth] = (start + match.start(), start + match.end())
            nth += 1
    return places


def toxic_passages(text: str | None, scores: dict[str, float], model: ToxicityModel) -> list[dict]:
    """The segments of a text that chance doesn't explain, in order: start and
    stop in code points, and surprise, the negative log of their number by chance."""
    values = word_scores(text, scores)
    by_chance = math.log(max(model.rate * len(values), 1e-300))
    odd = [(start, stop, model.decay * score - by_chance) for start, stop, score in maximal_segments(values)]
    odd = [s for s in odd if s[2] > -math.log(CHANCE)]
    if not odd:
        return []
    places = _places(text, [w for start, stop, _ in odd for w in (start, stop - 1)])
    return [{"start": places[start][0], "stop": places[stop - 1][1], "surprise": surprise} for start, stop, surprise in odd]


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """(stem, n_toxic, n_docs) of ``labelled`` (text, toxic): documents with each beginning of a word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, toxic = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = {w[:STEM] for _, part in _blocks(text or "") for w in WORD.findall(part)}
                stems = {w[:n] for w in words for n in range(1, len(w) + 1)}
                every.update(stems)
                if label:
                    toxic.update(stems)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(every, pa.string()), "n_toxic": [toxic[s] for s in every],
                                              "n_docs": list(every.values())} if every else
                                             {"stem": pa.array([], pa.string()), "n_toxic": pa.array([], pa.int64()),
                                              "n_docs": pa.array([], pa.int64())})

    counts = labelled.select("text", "toxic").mapInArrow(counted, "stem string, n_toxic long, n_docs long")
    return counts.groupBy("stem").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_docs").alias("n_docs"))


def log_odds(counts: list[tuple[str, int, int]], share: float) -> dict[str, float]:
    """Log-odds per stem against ``share``, the share of toxic documents. Each
    stem's own share is drawn towards that of the stem a letter shorter. Stems
    that say the same as the shorter one are left out."""
    base = math.log(share / (1 - share))
    shares, odds = {"": share}, {"": 0.0}
    for stem, toxic, docs in sorted(counts, key=lambda c: len(c[0])):
        parent = next(stem[:n] for n in range(len(stem) - 1, -1, -1) if stem[:n] in shares)
        own = shares[stem] = (toxic + PRIOR_DOCS * shares[parent]) / (docs + PRIOR_DOCS)
        odds[stem] = math.log(own / (1 - own)) - base
    inherited = {s: next(odds[s[:n]] for n in range(len(s) - 1, -1, -1) if s[:n] in odds) for s in odds if s}
    # A stem may only go if its longer forms still find the same value, so compare with the nearest shorter one.
    return {s: round(odds[s], 4) for s in inherited if abs(odds[s] - inherited[s]) > 1e-3}


def _clean_law(clean: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """``decay`` and ``rate`` of the extreme-value law of clean documents' segments."""
    shared = clean.sparkSession.sparkContext.broadcast(model.odds)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(shared.value)
        for batch in batches:
            seen = Counter()
            for text in batch["text"].to_pylist():
                values = word_scores(text, scores)
                levels, counts = np.unique(np.round(values, 1), return_counts=True)
                seen.update({("word", float(s)): int(n) for s, n in zip(levels, counts)})
                seen.update(("segment", float(math.floor(s))) for _, _, s in maximal_segments(values))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in seen], pa.string()), pa.array([s for _, s in seen], pa.float64()),
                                              pa.array(seen.values(), pa.int64())], names=["kind", "score", "n"])

    rows = clean.select("text").mapInArrow(measured, "kind string, score double, n long").groupBy("kind", "score").agg(
        F.sum("n").alias("n")).collect()  # one row per tenth of a score
    words = np.array([(r.score, r.n) for r in rows if r.kind == "word"]).reshape(-1, 2)
    if not len(words):
        return 1.0, 1.0
    value, share = words[:, 0], words[:, 1] / words[:, 1].sum()
    low, high = 1e-3, 5.0
    for _ in range(60):  # the decay at which clean words gain nothing on average
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * value)).sum() < 1 else (low, middle)
    segments = Counter({r.score: r.n for r in rows if r.kind == "segment"})
    # Counted above a score that chance still reaches often enough.
    level = max((s for s in segments if sum(n for t, n in segments.items() if t >= s) >= 20), default=0.0)
    above = sum(n for s, n in segments.items() if s >= level) + 1
    return low, above / words[:, 1].sum() * math.exp(low * level)


def with_toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages`` (start and stop
    in code points, and surprise). Columns of these names are replaced. A null or
    empty text has no passages and the score of a text without any."""
    kept = docs.drop("toxicity", "toxic_passages")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField(
        "toxic_passages", T._parse_datatype_string("array<struct<start: bigint, stop: bigint, surprise: double>>"))])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scores = _WordScores(known.odds)
        for batch in batches:
            passages = [toxic_passages(text, scores, known) for text in batch["text"].to_pylist()]
            surprise = np.array([sum(p["surprise"] for p in found) for found in passages])
            toxicity = 1 / (1 + np.exp(-(known.intercept + known.slope * np.minimum(surprise, MOST_SURPRISE))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(toxicity, pa.float64()), pa.array(passages, pa.list_(_PASSAGE))],
                                             names=[*batch.schema.names, "toxicity", "toxic_passages"])

    return kept.mapInArrow(scanned, schema)


#: More surprise than this changes no score.
MOST_SURPRISE = 30.0


def _score_line(seen: DataFrame) -> tuple[float, float]:
    """Slope and intercept of the log-odds of ``toxic`` along the surprise, by Newton's method."""
    surprise = F.least(F.aggregate("toxic_passages", F.lit(0.0), lambda total, p: total + p["surprise"]), F.lit(MOST_SURPRISE))
    rows = seen.groupBy(F.round(surprise).alias("x")).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    x, toxic, n = (np.array([float(r[c]) for r in rows]) for c in ("x", "toxic", "n"))
    inputs, line = np.stack([np.ones_like(x), x / MOST_SURPRISE]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-line @ inputs))
        slope = inputs @ (toxic - n * p) - line * 0.1
        line = line + np.linalg.solve((inputs * (n * p * (1 - p))) @ inputs.T + 0.1 * np.eye(2), slope)
    return float(line[1] / MOST_SURPRISE), float(line[0])


def with_some_labels(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """(text, toxic) of about ``fit_docs`` labelled documents, taken by the hash of
    their doc_id. So few labels fit in every task, and the texts stay in place."""
    share = min(1.0, fit_docs / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select("text", "toxic")


def fitted(labelled: DataFrame) -> ToxicityModel:
    """A model from ``labelled`` (text, toxic 0 or 1); other labels are left out.

    Three quarters of the texts set the log-odds, the rest the extreme-value law
    and the scores; equal texts go together. Without both kinds of documents every
    score is 0.5 or follows the one label there is.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    sample = stored(known.withColumn("part", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(4))), "labelled-texts")
    learnt = F.col("part") > 0
    docs, toxic = sample.filter(learnt).agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    # As many rows as so many documents have word beginnings in common.
    counts = _stem_counts(sample.filter(learnt)).filter(F.col("n_docs") >= FEWEST_DOCS).toArrow().to_pydict()
    model = ToxicityModel(log_odds(list(zip(*counts.values())), (toxic + 1) / (docs + 2)))
    held = sample.filter(~learnt)
    decay, rate = _clean_law(held.filter("toxic = 0"), model)
    model = replace(model, decay=decay, rate=rate)
    slope, intercept = _score_line(with_toxic_passages(held, model))
    return replace(model, slope=slope, intercept=intercept)


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth kept for judging the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the labels that aren't held out."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_source(spark, source_dir, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = with_toxic_passages(docs, fitted(with_some_labels(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")
