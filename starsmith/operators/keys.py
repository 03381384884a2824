"""First-wins members and dense surrogate keys.

Dimensions number their members 1..N, without gaps, in the order the members
first appear. Doing that with one unpartitioned ``row_number`` would put the
whole dimension on one task. Instead every member carries a unique order value
(its first ``row_ord``, or a day number for dates) and the numbering is split:

1. members are bucketed by the high bits of that value (``bucket_bits``);
2. each bucket is numbered with ``row_number`` over its own window partition;
3. a table of bucket sizes, one row per non-empty bucket, gives each bucket
   the running total of the buckets before it.

Because order values are unique, a bucket holds at most ``2**bucket_bits``
members, which bounds every window partition; the bucket table has one row
per non-empty bucket and is joined back on the bucket (Spark picks broadcast
or shuffle by its measured size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_ORDER = "_first_ord"
DEFAULT_BUCKET_BITS = 20


def first_wins(df: DataFrame, keys: Sequence[Column | str], attributes: Sequence[Column | str] = (),
               order_col: str = "row_ord") -> DataFrame:
    """One row per distinct ``keys`` (null is one member) with ``attributes``
    taken from the member's row with the smallest ``order_col``, even when
    null. Adds ``_first_ord``, that smallest order value, unique among all rows.

    A hash aggregate first reduces each combination of key and attributes to its
    smallest order value, one row per task, before anything moves. The member's row
    is then chosen among its few combinations, so no step sorts or moves all rows.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    attr_cols = [F.col(a) if isinstance(a, str) else a for a in attributes]
    if not attr_cols:
        return df.groupBy(*key_cols).agg(F.min(order_col).alias(FIRST_ORDER))
    keys_n, named = len(key_cols), df.select(*key_cols, *attr_cols).columns
    inner = [f"_c{i}" for i in range(len(named))]
    seen = df.select(*[c.alias(i) for c, i in zip([*key_cols, *attr_cols], inner)], F.col(order_col).alias(FIRST_ORDER))
    seen = seen.groupBy(*inner).agg(F.min(FIRST_ORDER).alias(FIRST_ORDER))
    first = seen.groupBy(*inner[:keys_n]).agg(F.min(F.struct(FIRST_ORDER, *inner[keys_n:])).alias("_first"))
    members = [F.col(i if n < keys_n else f"_first.{i}").alias(name) for n, (i, name) in enumerate(zip(inner, named))]
    return first.select(*members[:keys_n], f"_first.{FIRST_ORDER}", *members[keys_n:])


def dense_key(members: DataFrame, order_col: str, key_col: str,
              bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Prepend ``key_col``: 1..N without gaps in ascending ``order_col``.

    ``order_col`` must be a unique, non-null integral value per member.
    """
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    tagged = members.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per non-empty bucket: the running total of the buckets before it.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col))
    numbered = tagged.withColumn("_rank", F.row_number().over(within))
    out = numbered.join(offsets, "_bucket")
    rest = [c for c in members.columns]
    return out.select((F.col("_offset") + F.col("_rank")).cast("bigint").alias(key_col), *rest)
