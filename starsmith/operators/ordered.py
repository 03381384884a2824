"""Written work tables, and positions and running totals over a total order.

Work tables are Parquet folders under the cluster's shared folder, each under a
name of its own, so a lost executor costs one task and never the steps before.

A total order is made once, by a range partitioning and a sort inside each
partition, and stored with the place of every row. Ranks and running totals
then need only one small row per partition from the rest of the table: no
step gathers all rows, or all rows of one key, in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.sources.tables import shared_dir

PLACE = "_place"
PART = "_part"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/starsmith/work/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written to the shared folder, with the writer's ``options``, and read back."""
    path = new_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_order(df: DataFrame, order: Sequence[Column], purpose: str) -> DataFrame:
    """``df`` written in the total order ``order``, with ``_part``, the range a
    row fell into, and ``_place``, which rises along the whole order. End
    ``order`` with a unique column, so that no value can fill a range alone."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranged.withColumn(PLACE, F.monotonically_increasing_id())
    return stored(placed.withColumn(PART, F.shiftright(PLACE, 33).cast("int")), purpose)


def _with_offsets(rows: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` joined with the ``offsets`` of their range and keys; null keys match."""
    named = offsets.withColumnsRenamed({k: f"_of_{k}" for k in (PART, *keys)})
    match = F.col(PART) == F.col(f"_of_{PART}")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return rows.join(named, match)


def with_rank(ordered: DataFrame, rank: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: 0, 1, 2 ... along the stored order, anew for each value of
    ``keys``. The stored order must start with ``keys``."""
    firsts = ordered.groupBy(PART, *keys).agg(F.min(PLACE).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    base = (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_base")
    joined = _with_offsets(ordered, firsts.select(PART, *keys, base), keys)
    return joined.select(*ordered.columns, (F.col(PLACE) + F.col("_base")).alias(rank))


def with_running_totals(ordered: DataFrame, totals: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Add, for each ``name -> column`` of ``totals``, the sum of that column
    over the rows before this one in the stored order, anew for each value of
    ``keys``. The stored order must start with ``keys``."""
    sums = ordered.groupBy(PART, *keys).agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(PART, *keys, *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_base_{n}")
                                         for n in totals])
    inside = Window.partitionBy(PART, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_here_{n}")
                                  for n, c in totals.items()])
    return _with_offsets(local, offsets, keys).select(
        *ordered.columns, *[(F.col(f"_here_{n}") + F.col(f"_base_{n}")).alias(n) for n in totals])
