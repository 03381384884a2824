"""Quality rules: plain limits first, then robust outliers within each language and source.

Documents with too few words or too much repetition fail outright. The others
are described by a vector of transformed statistics, and each language and
source gets a centre and a covariance by the minimum-covariance-determinant
method: of all halves or more of its documents, those that lie closest together
set the estimate, so junk can't widen the limits it is judged by. A document
whose Mahalanobis distance from its centre is too large is rejected.

The closest documents are found by repeated concentration steps. Each step is
one aggregation: documents are summed up by distance band, and the nearest
bands that hold the wanted share give the next centre and covariance. The last
steps take all documents within the limit instead, as most sound documents
repeat nothing and the nearest ones alone would leave no room for those that do.

The same steps over all documents come first. Each group's estimate starts from
theirs and is drawn towards it, strongly for small groups and hardly for large
ones, so that a source with three documents is judged by the same rule as one
with a billion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.stored import stored
from starsmith.llm.words import WHITE_SPACE, length_without, words_of
from starsmith.sources.tables import read_source

WINDOW = 5
FEWEST_WORDS = 10
#: Most per cent of words in repeated windows.
MOST_REPEATED = 20
SYMBOLS = "#*$%&|<>"

#: Statistics of the vector, with the spread that each has at least, in its own unit.
FEATURES = {"word_length": 0.10, "symbols": 0.05, "copied_lines": 0.15, "repeated_words": 0.10}
#: Share of a group's documents that sets its estimate.
CORE = 0.75
#: The estimate over all documents counts as much as so many documents of a group.
PRIOR_DOCS = 30
#: A document that is odd among all documents counts as one in a large group, and as half of one in a group of this size.
ODD_DOCS = 3_000
STEPS = 6
#: So many of the steps, the last ones, take all documents within the limit.
WIDE_STEPS = 2
#: Largest squared distance, ten spreads from the centre. Sound text has long tails, junk lies far beyond them.
LIMIT = 100.0
#: Distance bands per doubling.
BANDS = 8


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use; a null text counts as empty.

    n_words; word_chars, code points in words; n_symbols; n_lines with a word
    and n_dup_lines, those equal to an earlier one; n_repeat_words, the words
    inside five-word windows that occur twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: length_without(line, WHITE_SPACE) > 0)
    split = docs.withColumns({"_words": words_of(text), "_lines": lines})

    def window_keys(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    keys = F.when(F.size("_words") >= WINDOW, F.transform(F.array("_words"), window_keys)[0])
    counted = split.select(
        *docs.columns, "_words", keys.alias("_keys"),
        F.size("_words").cast("long").alias("n_words"),
        length_without(text, WHITE_SPACE).alias("word_chars"),
        (F.length(text) - length_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    any_repeat = F.size(F.array_distinct("_keys")) < F.size("_keys")
    repeated = F.when(F.col("_keys").isNotNull() & any_repeat, _words_in_repeated_windows(F.col("_words")))
    return counted.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("_words", "_keys")


def _words_in_repeated_windows(words: Column) -> Column:
    """Compares the windows themselves: sorted with their places, equal ones are
    neighbours. Each repeated window then counts its words up to the next one."""

    def windows(ws: Column) -> Column:
        return F.array_sort(F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW), lambda i: F.struct(
            F.concat_ws(" ", *[F.get(ws, i + k) for k in range(WINDOW)]).alias("window"), i.alias("at"))))

    def places(sorted_: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            near = [F.coalesce(F.get(sorted_, i + d)["window"] == x["window"], F.lit(False)) for d in (-1, 1)]
            return near[0] | near[1]
        return F.array_sort(F.transform(F.filter(sorted_, twice), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # Each one-element array binds its value once, where a plain expression would be computed anew per element.
    bound = F.transform(F.array(words), windows)
    return F.transform(F.transform(bound, places), covered)[0]


def fails_limits() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def features() -> dict[str, Column]:
    """The transformed statistics. Ratios are damped for short documents, whose
    plain ratios scatter widely without being odd."""
    return {
        "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 250)),
        "copied_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 50)),
    }


def _distance(x: Sequence[str], centre: Column, factor: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the lower
    triangular ``factor`` of the covariance, stored row by row."""
    total, solved = F.lit(0.0), []
    for i, name in enumerate(x):
        row = i * (i + 1) // 2
        rest = F.col(name) - centre[i]
        for j, z in enumerate(solved):
            rest = rest - factor[row + j] * z
        solved.append(rest / factor[row + i])
        total = total + solved[-1] * solved[-1]
    return total


def _factored(df: DataFrame, size: int, covariance: dict[tuple[int, int], Column]) -> DataFrame:
    """``df`` with ``factor``, the lower triangular factor of a positive definite matrix."""
    for i in range(size):
        for j in range(i + 1):
            rest = covariance[i, j]
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            df = df.withColumn(f"_l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}{j}"))
    names = [f"_l{i}{j}" for i in range(size) for j in range(i + 1)]
    return df.withColumn("factor", F.array(*names)).drop(*names)


def _next_estimates(measured: DataFrame, groups: Sequence[str], x: Sequence[str], prior: tuple[list[float], list[float]],
                    weight: int, wide: bool) -> DataFrame:
    """``centre``, ``scatter`` and its ``factor`` per group, from the documents
    nearest by ``_d`` or, if ``wide``, all within the limit. ``prior``, a centre
    and scatter, counts as ``weight`` documents. Documents that are ``_odd`` count
    the less the smaller their group is: a few can't vouch for each other."""
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    band = F.floor(F.log2(F.col("_d") + 2.0 ** -10) * BANDS)
    sums = measured.groupBy(*groups, "_odd", band.alias("_band")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(x)],
        *[F.sum(F.col(x[i]) * F.col(x[j])).alias(f"_p{i}{j}") for i, j in pairs])
    group, nearer = Window.partitionBy(*groups), Window.partitionBy(*groups).orderBy("_band")
    ranked = sums.withColumns({
        "_all": F.sum("_n").over(group),
        "_nearer": F.coalesce(F.sum("_n").over(nearer.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    near = F.col("_band") < math.floor(math.log2(LIMIT) * BANDS) if wide else F.col("_nearer") < CORE * F.col("_all")
    share = F.when(~near, 0.0).when(F.col("_odd"), F.col("_all") / (F.col("_all") + ODD_DOCS)).otherwise(1.0)
    kept = ranked.withColumn("_share", share).groupBy(*groups).agg(*[
        F.sum(F.col("_share") * F.col(c)).alias(c) for c in sums.columns if c not in (*groups, "_odd", "_band")])
    middle, spread = prior
    count = F.greatest(F.coalesce("_n", F.lit(0.0)) + weight, F.lit(1.0))
    centre = [(F.coalesce(f"_s{i}", F.lit(0.0)) + weight * middle[i]) / count for i in range(len(x))]
    scatter = {(i, j): (F.coalesce(f"_p{i}{j}", F.lit(0.0)) + weight * (spread[k] + middle[i] * middle[j])) / count - centre[i] * centre[j]
               for k, (i, j) in enumerate(pairs)}
    floor = {(i, j): scatter[i, j] + (0.05 if i == j else 0.0) for i, j in pairs}
    return _factored(kept, len(x), floor).select(
        *groups, F.array(*centre).alias("centre"), F.array(*scatter.values()).alias("scatter"), "factor")


def robust_estimates(vectors: DataFrame, groups: Sequence[str], x: Sequence[str]) -> DataFrame:
    """``centre`` and ``factor`` per group by minimum covariance determinant.

    ``vectors`` holds standardised columns ``x``: 0 and 1 are the centre and
    spread over all documents, from which the estimate over all of them starts.
    """
    centre = [0.0] * len(x)
    factor = scatter = [1.0 if i == j else 0.0 for i in range(len(x)) for j in range(i + 1)]

    def from_all() -> Column:
        return _distance(x, F.array(*map(F.lit, centre)), F.array(*map(F.lit, factor)))

    for step in range(STEPS):
        measured = vectors.select(*x, F.lit(False).alias("_odd"), from_all().alias("_d"))
        centre, scatter, factor = _next_estimates(measured, [], x, (centre, scatter), 0, step >= STEPS - WIDE_STEPS).first()

    marked = vectors.withColumn("_odd", from_all() > LIMIT)
    estimates = vectors.select(*groups).distinct().select(
        *groups, F.array(*map(F.lit, centre)).alias("centre"), F.array(*map(F.lit, factor)).alias("factor"))
    for step in range(STEPS):
        estimates = _next_estimates(_measured(marked, estimates, groups, x), groups, x, (centre, scatter), PRIOR_DOCS,
                                    step >= STEPS - WIDE_STEPS).drop("scatter")
        estimates = estimates.checkpoint() if step < STEPS - 1 else estimates
    return estimates


def _measured(vectors: DataFrame, estimates: DataFrame, groups: Sequence[str], x: Sequence[str]) -> DataFrame:
    """``vectors`` with ``_d``, the squared distance from the group's centre."""
    other = estimates.select(*[F.col(g).alias(f"_of_{g}") for g in groups], "centre", "factor")
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    joined = vectors.join(other, same)
    return joined.select(*vectors.columns, _distance(x, F.col("centre"), F.col("factor")).alias("_d"))


def judged(statistics: DataFrame, groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """``statistics`` with ``base_failed``, ``distance`` and ``kept``.

    Reads its input several times, so pass a stored table. Null languages and
    sources are groups of their own. Documents that fail the plain limits take
    no part in the estimates and have no distance.
    """
    x = list(FEATURES)
    passed = statistics.withColumn("base_failed", fails_limits())
    vectors = passed.filter(~F.col("base_failed")).withColumns(features())
    middles = vectors.agg(*[F.percentile_approx(c, 0.5, 10_000).alias(c) for c in x]).first()
    spread = vectors.agg(*[F.percentile_approx(F.abs(F.col(c) - F.lit(middles[c])), 0.5, 10_000).alias(c)
                           for c in x]).first()
    scaled = {c: (v - F.lit(middles[c])) / max(FEATURES[c], 1.4826 * (spread[c] or 0.0))
              for c, v in features().items()}
    # Stored as plain columns, which each of the many steps below reads again.
    standard = stored(passed.withColumns({f"_{c}": v for c, v in scaled.items()}), "standard-statistics")
    names = [f"_{c}" for c in x]
    estimates = robust_estimates(standard.filter(~F.col("base_failed")), groups, names)
    measured = _measured(standard, estimates_or_unit(standard, estimates, groups, len(x)), groups, names)
    distance = F.when(~F.col("base_failed"), F.col("_d"))
    return measured.select(*statistics.columns, "base_failed", distance.alias("distance"),
                           (~F.col("base_failed") & (F.col("_d") <= LIMIT)).alias("kept"))


def estimates_or_unit(standard: DataFrame, estimates: DataFrame, groups: Sequence[str], size: int) -> DataFrame:
    """``estimates`` with a row for each group that has only failed documents, so that these aren't lost."""
    unit = [1.0 if i == j else 0.0 for i in range(size) for j in range(i + 1)]
    every = standard.select(*groups).distinct().select(
        *groups, F.array(*[F.lit(0.0)] * size).alias("centre"), F.array(*map(F.lit, unit)).alias("factor"))
    known = estimates.select(*groups, "centre", "factor", F.lit(True).alias("_known"))
    both = known.unionByName(every.withColumn("_known", F.lit(False)))
    best = both.groupBy(*groups).agg(F.max_by(F.struct("centre", "factor"), "_known").alias("_best"))
    return best.select(*groups, "_best.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, unchanged. A doc_id
    that repeats is judged row by row: equal rows are kept or dropped together."""
    keyed = docs.withColumn("_text_key", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    slim = with_statistics(keyed.select("_text_key", "text", "lang", "source")).drop("text")
    verdicts = judged(stored(slim, "quality-statistics"))
    bad = verdicts.filter(~F.col("kept")).select("_text_key", "lang", "source").distinct()
    same = (F.col("k._text_key") == F.col("b._text_key")) & F.col("k.lang").eqNullSafe(F.col("b.lang")) \
        & F.col("k.source").eqNullSafe(F.col("b.source"))
    return keyed.alias("k").join(bad.alias("b"), same, "left_anti").drop("_text_key")


def quality_rules(spark, source_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = read_source(spark, source_dir, "documents")
    statistics = with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    return judged(stored(statistics, "quality-statistics")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
