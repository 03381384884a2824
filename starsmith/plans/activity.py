"""Distinct active customers over any recent days, from stored daily sketches.

Each market and day keeps one HyperLogLog sketch of its customers. Sketches merge,
so a period's customers are counted from its days, without the sales lines; and a
new load only adds the sketches of its own lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.plans.report_jobs import star_lines
from starsmith.sources.warehouse import work_warehouse

DAILY_CUSTOMERS = "daily_customers"
PERIODS = (7, 30, 365)
#: Sketches of 2**14 registers: a standard error of 0.8 %.
PRECISION = 14


def daily_customers(lines: DataFrame) -> DataFrame:
    """One sketch of the customers of each market (null included) and order date."""
    dated = lines.where("cliente_ID IS NOT NULL AND order_date IS NOT NULL")
    return dated.groupBy("mercado", F.col("order_date").alias("day")).agg(F.hll_sketch_agg("cliente_ID", PRECISION).alias("customers"))


def _union_over(days: WindowSpec) -> Column:
    """The merged sketch of ``days``; null where none of them has one."""
    return F.when(F.count("customers").over(days) > 0, F.hll_union_agg("customers").over(days))


def active_customers(daily: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Estimated distinct customers of the last days up to each calendar day, per
    market and over all of them, from the sketches ``daily``.

    The calendar is cut into blocks as long as the period. Any period is the end of
    one block and the start of the next, so two sketches that grow along the blocks
    answer it, however long it is. A market has one row per calendar day here.
    """
    merged = F.hll_union_agg("customers").alias("customers")
    markets = daily.where("mercado IS NOT NULL").groupBy("mercado", "day").agg(merged).select(F.lit(False).alias("all_markets"), "*")
    everywhere = daily.groupBy("day").agg(merged).select(F.lit(True).alias("all_markets"), F.lit(None).cast("string").alias("mercado"), "*")
    sketches = stored(markets.unionByName(everywhere), "merged-sketches")
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), F.datediff("day", "first").alias("place"))
    groups = sketches.select("all_markets", "mercado").distinct()
    # Both sides are small: the markets, and the days of the calendar.
    days = stored(groups.join(F.broadcast(calendar)).alias("d").join(
        sketches.alias("s"), F.expr("d.day = s.day AND d.all_markets = s.all_markets AND d.mercado <=> s.mercado"), "left")
        .select("d.*", "s.customers"), "days-of-markets")

    group = ("all_markets", "mercado")
    result = days.select(*group, "day")
    for length in periods:
        block = Window.partitionBy(*group, F.floor(F.col("place") / length)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        forward, backward = block.orderBy("place"), block.orderBy(F.desc("place"))
        grown = days.select(*group, "day", "place", _union_over(forward).alias("since_start"), _union_over(backward).alias("until_end"))
        before = F.lag("until_end", length - 1).over(Window.partitionBy(*group).orderBy("place"))
        # A period that fills one block is that block's whole sketch.
        parts = grown.select(*group, "day", "since_start", F.when(F.col("place") % length != length - 1, before).alias("before"))
        active = parts.select(F.col("all_markets").alias("_all"), F.col("mercado").alias("_market"), F.col("day").alias("_day"), F.coalesce(
            F.hll_sketch_estimate(F.hll_union("since_start", "before")), F.hll_sketch_estimate(F.coalesce("since_start", "before")),
            F.lit(0)).cast("long").alias(f"active_{length}"))
        result = result.join(active, F.expr("all_markets = _all AND mercado <=> _market AND day = _day")).drop("_all", "_market", "_day")
    return result


def customer_sketches_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers over 7, 30 and 365 days, from the extract's stored daily sketches."""
    wh = work_warehouse(spark, source_dir, "activity")
    wh.replace({DAILY_CUSTOMERS: daily_customers(star_lines(spark, source_dir, customers=True))})
    return active_customers(wh.table(DAILY_CUSTOMERS))
