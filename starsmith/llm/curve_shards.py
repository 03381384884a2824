"""Shards along a Hilbert curve, so that readers can skip files by several columns.

Each metadata column is cut at its quantiles into cells that hold about as many
rows. The cells of all columns give a point in a grid, and the Hilbert curve
visits that grid so that near points on the curve are near in every column.
Documents are sorted along the curve and the sorted run is cut into shards of
nearly equal size. Every file then spans a narrow range of each column, which
its Parquet statistics show.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.stored import PART, PLACE, new_folder, stored_in_order, with_rank, with_running_totals
from starsmith.sources.tables import read_source

SHARDS = 8
#: Bits per column: 16 cells each.
BITS = 4
DIMENSIONS = ("source", "lang", "n_chars")


def cell_bounds(docs: DataFrame, column: str, cells: int) -> list:
    """The values that cut ``column`` into ``cells`` of about equal row counts:
    exact quantiles for any type that can be sorted, at most ``cells`` - 1."""
    counts = docs.filter(F.col(column).isNotNull()).groupBy(column).count()
    ordered = with_running_totals(stored_in_order(counts, [F.col(column)], "cell-counts"), {"_before": "count"})
    rows = ordered.agg(F.sum("count")).first()[0] or 0
    steps = F.floor(F.col("_before") * cells / F.lit(max(rows, 1)))
    last = F.floor((F.col("_before") + F.col("count") - 1) * cells / F.lit(max(rows, 1)))
    # The value at which a new cell begins; a frequent one may begin several, of which it fills the first.
    begins = ordered.filter((F.col("_before") > 0) & ((steps != last) | (F.col("_before") * cells % rows < cells)))
    return sorted(r[0] for r in begins.select(column).collect())[:cells - 1]


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a point whose coordinates have ``bits``
    bits each, by Skilling's method: undo the turns and mirrorings of each
    level from the top, then read the bits of all coordinates in turn."""
    names = [f"x{i}" for i in range(len(cells))]
    pack = lambda xs: F.struct(*[x.alias(n) for x, n in zip(xs, names)])
    state = F.array(pack([c.cast("int") for c in cells]))

    def level(bit: int, i: int):
        def turned(s: Column) -> Column:
            xs = [s[n] for n in names]
            low = F.lit((1 << bit) - 1)
            swap = xs[0].bitwiseXOR(xs[i]).bitwiseAND(low)
            mirrored = xs[i].bitwiseAND(F.lit(1 << bit)) != 0
            first = F.when(mirrored, xs[0].bitwiseXOR(low)).otherwise(xs[0].bitwiseXOR(swap))
            if i == 0:
                return pack([F.when(mirrored, xs[0].bitwiseXOR(low)).otherwise(xs[0]), *xs[1:]])
            other = F.when(mirrored, xs[i]).otherwise(xs[i].bitwiseXOR(swap))
            return pack([first, *xs[1:i], other, *xs[i + 1:]])
        return turned

    for bit in range(bits - 1, 0, -1):
        for i in range(len(cells)):
            state = F.transform(state, level(bit, i))

    def gray(s: Column) -> Column:
        xs = [s[names[0]]]
        for n in names[1:]:
            xs.append(s[n].bitwiseXOR(xs[-1]))
        flips = F.lit(0)
        for bit in range(bits - 1, 0, -1):
            flips = F.when(xs[-1].bitwiseAND(F.lit(1 << bit)) != 0, flips.bitwiseXOR(F.lit((1 << bit) - 1))).otherwise(flips)
        return pack([x.bitwiseXOR(flips) for x in xs])

    def read(s: Column) -> Column:
        index = F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for n in names:
                index = index * 2 + F.shiftright(s[n], bit).bitwiseAND(F.lit(1))
        return index

    return F.transform(F.transform(state, gray), read)[0]


def curve_place(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, bits: int = BITS) -> Column:
    """Each row's place on the curve through ``dimensions``; nulls lie in the first cell."""
    cells = []
    for column in dimensions:
        bounds = cell_bounds(docs, column, 1 << bits)
        cell = F.lit(0)
        for b in bounds:
            cell = cell + F.when(F.col(column) >= F.lit(b), 1).otherwise(0)
        cells.append(cell)
    return hilbert_index(cells, bits)


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                 bits: int = BITS) -> None:
    """Write ``docs`` under ``path`` in folders ``shard=0`` and on, sorted along
    the curve, with nearly equal bytes (a document counts its UTF-8 bytes and
    one more). Adds ``size`` and ``_place``, which rises along the curve."""
    sized = docs.withColumns({"size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"),
                              "_curve": curve_place(docs, dimensions, bits)})
    # The cuts are found on sizes alone; the texts move once, to their final files.
    order = [F.col("_curve"), F.col("doc_id")]
    ordered = with_running_totals(stored_in_order(sized.select("_curve", "doc_id", "size"), order, "curve-sizes"), {"_before": "size"})
    total = ordered.agg(F.sum("size")).first()[0] or 0
    shard_of = F.floor((F.col("_before") + F.col("size") / 2) * shards / F.lit(max(total, 1)))
    cuts = ordered.groupBy(shard_of.alias("shard")).agg(F.min(F.struct("_curve", "doc_id")).alias("first")).collect()
    shard = F.lit(0)
    for first in sorted(r["first"] for r in cuts if r["shard"] > 0):
        later = (F.col("_curve") > first["_curve"]) | ((F.col("_curve") == first["_curve"]) & (F.col("doc_id") >= first["doc_id"]))
        shard = shard + F.when(later, 1).otherwise(0)
    ranged = sized.withColumn("shard", shard).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn(PLACE, F.monotonically_increasing_id()).drop("_curve").write.partitionBy("shard").parquet(path)


def sharded_documents(spark, source_dir: str) -> DataFrame:
    """Write all documents to eight shards and report each as read back: size,
    checksum of its text, shard, and its slot in the shard."""
    path = new_folder(spark, "shards")
    write_shards(read_source(spark, source_dir, "documents"), path)
    stored = spark.read.parquet(path).withColumn(PART, F.shiftright(PLACE, 33).cast("int"))
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")))
    slots = with_rank(stored.select("doc_id", "size", crc.alias("text_crc32"), "shard", PART, PLACE), "slot", ["shard"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
