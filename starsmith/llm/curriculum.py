"""Mixing sources to target weights that change over the training run.

Every source has a weight schedule: a weight at the start and at the end of
training, linear between them. The mean weight sets how many words the source
gives in all; the shape of the schedule sets when they come. A source's
documents form one stream, repeated when its target is larger than the source.
A word at share ``u`` of that stream is due at the time ``t`` at which the
integrated schedule reaches ``u``, so inverting the integral gives each
document its training position, and sorting by position gives the training
order. All of it is DataFrame work; the only numbers that reach the program
are two sums per round of sharing out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.stored import stored, stored_in_order, with_rank, with_running_totals
from starsmith.llm.words import word_count
from starsmith.sources.tables import read_source

#: Weight at the start and at the end of training, dealt to the sources in turn; their means are 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))
#: A source, and each of its documents, is repeated at most so often.
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source_size``, its
    schedule ``begins`` and ``ends``, and ``target``, the words it gives.

    Sources in code-point order, null last, take the schedules in turn. The
    targets add up to all sizes, in proportion to the mean weights, but none
    exceeds ``most_repeats`` times its source; what a full source can't take
    is shared among the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_rank(stored_in_order(totals, [F.col("source").asc_nulls_last()], "source-sizes"), "_nth")
    turn = (F.col("_nth") % len(schedules) + 1).cast("int")
    begins, ends = (F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), turn) for k in (0, 1))
    sources = stored(numbered.select("source", "source_size", begins.alias("begins"), ends.alias("ends"),
                                     ((begins + ends) / 2).alias("_weight"),
                                     (F.col("source_size") * most_repeats).alias("_most")), "source-weights")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, -1.0
    while per_weight != before:
        before = per_weight
        full = F.col("_most") <= F.col("_weight") * before
        given, weight = sources.agg(F.sum(F.when(full, F.col("_most"))),
                                    F.sum(F.when(~full, F.col("_weight")))).first()
        if not weight:
            break
        per_weight = max(before, (words - (given or 0)) / weight)
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * per_weight)
    return sources.select("source", "source_size", "begins", "ends", target.alias("target"))


def due_at(share: Column, begins: Column, ends: Column) -> Column:
    """The time from 0 to 1 at which a linear schedule has given ``share`` of its whole demand."""
    rise = (ends - begins) / (begins + ends)
    root = F.sqrt(F.greatest(F.lit(0.0), (1 - rise) * (1 - rise) + 4 * rise * share))
    return F.least(F.lit(1.0), 2 * share / (1 - rise + root))


def curriculum(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
               most_repeats: int = MOST_REPEATS, key: str = "doc_id") -> DataFrame:
    """When, and with how many words, each row of ``sizes`` (doc_id, source,
    size, and ``key``, which tells rows apart) is due in training.

    Adds ``source_size``, ``target`` and ``copies``, an array of (``due`` from
    0 to 1, ``words``) with an entry for each time the document is used. A
    source's documents are used in an order drawn from their ids. Only where a
    source's demand ends is a document used in part: its first words. Documents
    without words are never used. Equal rows are used like different documents.
    """
    drawn = sizes.select(*sizes.columns, F.xxhash64("doc_id").alias("_draw"))
    order = [F.col("source").asc_nulls_last(), F.col("_draw"), F.col("doc_id"), F.col(key)]
    placed = with_running_totals(stored_in_order(drawn, order, "mix-order"), {"_begin": "size"}, ["source"])
    targets = source_targets(sizes, schedules, most_repeats)
    joined = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))

    def copy(nth: int) -> Column:
        start = F.col("_begin") + nth * F.col("source_size")
        words = F.least(F.col("size"), F.round(F.col("target")).cast("long") - start)
        middle = (start + words / 2) / F.greatest(F.col("target"), F.lit(1.0))
        due = due_at(F.least(F.lit(1.0), middle), F.col("begins"), F.col("ends"))
        return F.struct(due.alias("due"), words.alias("words"))

    copies = F.filter(F.array(*[copy(n) for n in range(most_repeats)]), lambda c: c["words"] > 0)
    return joined.select(*sizes.columns, "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents in training order, with the columns of ``docs``.

    A document used several times has as many rows; one that isn't used has
    none. Texts stay whole: where a source's demand ends inside a document, it is
    used if that comes nearer to the demand. Rows that repeat are documents of
    their own. Needs columns doc_id, text and source; others pass through.
    """
    # The row travels as one value, so that its columns can have any names.
    numbered = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("nth"),
                                  word_count(F.col("text")).alias("size")), "numbered-documents")
    plan = curriculum(numbered.select("nth", "row.doc_id", "row.source", "size"), key="nth")
    whole = F.filter("copies", lambda c: 2 * c["words"] >= F.col("size"))
    used = numbered.select("nth", "row").join(plan.select("nth", F.explode(F.transform(whole, lambda c: c["due"])).alias("due")), "nth")
    ordered = used.repartitionByRange("due", "nth").sortWithinPartitions("due", "nth")
    return ordered.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixed_sources(spark, source_dir: str) -> DataFrame:
    """How the mix uses every document: its words, its source's words and
    target, the words taken from it, and when it is first due; in the order in
    which documents come up, those never used last."""
    docs = read_source(spark, source_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    result = curriculum(sizes).select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                                      F.array_min(F.transform("copies", lambda c: c["due"])).alias("first_due"))
    order = [F.col("first_due").asc_nulls_last(), F.col("doc_id")]
    return result.repartitionByRange(*order).sortWithinPartitions(*order)
