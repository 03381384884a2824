"""Positions and running totals over one global order, without one big task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row to a single task. Here rows are partitioned by ranges of the whole
sort order and stored; small per-range counts and sums then give every range
its offset. Rows that tie on the leading column are told apart by the remaining
ones, so a value that most rows share is spread over many ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored_in_order, with_rank, with_running_totals


def shuffle_partitions(df: DataFrame) -> int:
    """The number of partitions that the session names for shuffles."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_splits(df: DataFrame, leads: Sequence[str], ranges: int | None = None) -> dict[str, list[float]]:
    """Split points cutting each numeric column of ``leads`` into about
    ``ranges`` value ranges of similar row counts, from one sampling pass: as
    many as the session has shuffle partitions unless given. At most ``ranges``
    numbers per column reach the driver."""
    ranges = ranges or shuffle_partitions(df)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.approxQuantile(list(leads), probs, 1.0 / (4 * ranges)) if ranges > 1 else [[] for _ in leads]
    # The bucketizer needs at least one inner split, even for empty input.
    return {lead: [float("-inf"), *(sorted(set(c)) or [0.0]), float("inf")] for lead, c in zip(leads, cuts)}


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    *,
    position: str = "position",
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``position`` (1..n) in the total order ``order`` and, for each
    ``running`` entry ``out -> value column``, the running sum of that column
    up to and including the row. End ``order`` with a unique column."""
    running = dict(running or {})
    ranked = with_rank(stored_in_order(df, order, "ranking"), "_rank")
    if running:
        ranked = with_running_totals(ranked, {f"_before_{o}": v for o, v in running.items()})
    return ranked.select(
        *df.columns, (F.col("_rank") + 1).cast("bigint").alias(position),
        *[(F.col(f"_before_{o}") + F.coalesce(F.col(v), F.lit(0))).alias(o) for o, v in running.items()])
