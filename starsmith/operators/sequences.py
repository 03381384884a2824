"""Running sums and change runs along an ordered key, split into buckets.

A window partitioned by a key sends all of that key's rows to one task; a key
holding a large share of the rows (one big customer, one big file) makes that
task the bottleneck. These operators cut each key's rows into buckets of
consecutive order values (``order >> bucket_bits``), work inside each
``(key, bucket)`` window partition, and carry what crosses a bucket boundary
(a running total, the previous row's value) through a small table with one
row per ``(key, bucket)``.

``order_col`` must be an integral value, unique within each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 16


def prefix_sum(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, out: str,
               inclusive: bool = True, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ascending
    ``order_col``, including the row itself when ``inclusive``."""
    return _prefix(df, keys, order_col, value, out, inclusive, bucket_bits, F.sum, lambda before, here: before + here)


def prefix_max(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, out: str,
               inclusive: bool = True, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Like ``prefix_sum``, with the largest ``value`` so far, or 0 if none is larger."""
    return _prefix(df, keys, order_col, value, out, inclusive, bucket_bits, F.max, F.greatest)


def _prefix(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, out: str, inclusive: bool, bucket_bits: int,
            total: Callable[[str], Column], joined_with: Callable[[Column, Column], Column]) -> DataFrame:
    tagged = df.withColumn("_ps_b", F.shiftright(F.col(order_col), bucket_bits)).withColumn("_ps_v", value)
    totals = tagged.groupBy(*keys, "_ps_b").agg(total("_ps_v").alias("_ps_t"))
    earlier = Window.partitionBy(*keys).orderBy("_ps_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_ps_k{i}") for i, k in enumerate(keys)],
                            F.col("_ps_b").alias("_ps_bb"),
                            F.coalesce(total("_ps_t").over(earlier), F.lit(0)).alias("_ps_off"))
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_ps_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    run = tagged.withColumn("_ps_run", F.coalesce(total("_ps_v").over(within), F.lit(0)))
    cond = run["_ps_b"] == offsets["_ps_bb"]
    for i, k in enumerate(keys):
        cond = cond & run[k].eqNullSafe(offsets[f"_ps_k{i}"])
    both = run.join(offsets, cond)
    return both.select(*df.columns, joined_with(F.col("_ps_off"), F.col("_ps_run")).alias(out))


def change_runs(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str],
                out: str = "run", bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``out``: per ``keys``, walking rows in ``order_col`` order, 1 for
    the first row and one more each time ``values`` differ from the previous
    row's (null equals null, text compared exactly)."""
    v = F.struct(*[F.col(c) for c in values])
    tagged = df.withColumn("_cr_b", F.shiftright(F.col(order_col), bucket_bits)).withColumn("_cr_v", v)
    in_bucket = Window.partitionBy(*keys, "_cr_b").orderBy(order_col)
    local = tagged.select("*", F.lag("_cr_v").over(in_bucket).alias("_cr_prev"),
                          (F.row_number().over(in_bucket) == 1).alias("_cr_head"))
    # Last value of every (key, bucket), and the one of the bucket before it.
    lasts = tagged.groupBy(*keys, "_cr_b").agg(F.max_by("_cr_v", F.col(order_col)).alias("_cr_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_cr_b")
    bounds = lasts.select(
        *[F.col(k).alias(f"_cr_k{i}") for i, k in enumerate(keys)], F.col("_cr_b").alias("_cr_bb"),
        F.lag("_cr_last").over(by_bucket).alias("_cr_before"),
        (F.row_number().over(by_bucket) == 1).alias("_cr_first_bucket"))
    cond = local["_cr_b"] == bounds["_cr_bb"]
    for i, k in enumerate(keys):
        cond = cond & local[k].eqNullSafe(bounds[f"_cr_k{i}"])
    joined = local.join(bounds, cond)
    previous = F.when(F.col("_cr_head"), F.col("_cr_before")).otherwise(F.col("_cr_prev"))
    starts = F.when(F.col("_cr_head") & F.col("_cr_first_bucket"), F.lit(1)).when(
        previous == F.col("_cr_v"), F.lit(0)).otherwise(F.lit(1))
    flagged = joined.select(*df.columns, starts.alias("_cr_start"))
    return prefix_sum(flagged, keys, order_col, F.col("_cr_start"), out, bucket_bits=bucket_bits).drop("_cr_start")
