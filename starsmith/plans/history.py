"""Sales seen from another time: by the customer attributes valid on the order
date, and as the reports stood at the end of an earlier day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.plans.delivery import DELIVERY, SECOND_DELIVERY, split_delivery
from starsmith.plans.loads import staged_order_lines, warehouse_for
from starsmith.sources.tables import read_source

CUSTOMER_VERSIONS = "customer_versions"
VERSION_COLUMNS = ("version", "valid_from", "customer_name", "segment")
#: Stands for the time before any delivery.
_BEFORE = "0001-01-01"


def customer_versions(staged: DataFrame) -> DataFrame:
    """The dated history of each customer: a version starts on the first order
    date and whenever name or segment differ from those of the order date before.
    On a date with several lines the last one in file order counts.

    Lines are reduced to one row per customer and date before any window sees
    them, so a customer has at most as many rows as the calendar has days.
    """
    dated = staged.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id", "order_date").agg(
        F.max_by(F.struct("customer_name", "segment"), "row_ord").alias("state"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = days.withColumn("before", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("customer_id", F.row_number().over(by_date).cast("bigint").alias("version"),
                         F.col("order_date").alias("valid_from"), "state.customer_name", "state.segment")


def at_customer_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``lines`` with the version of their customer that was valid on the order
    date, or nulls where there is none.

    The version is looked up once per customer and date asked for, in one pass
    over both in date order. Lines then meet it by customer and date, which
    spreads a customer with very many lines over the dates.
    """
    asked = lines.select("customer_id", "order_date").dropna().distinct().withColumn("found", F.lit(None).cast(
        versions.select(F.struct(*VERSION_COLUMNS).alias("found")).schema["found"].dataType))
    known = versions.select("customer_id", F.col("valid_from").alias("order_date"), F.struct(*VERSION_COLUMNS).alias("found"))
    until_date = Window.partitionBy("customer_id").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    valid = both.withColumn("found", F.last("found", ignorenulls=True).over(until_date)).where("asked").drop("asked")
    return lines.join(valid, ["customer_id", "order_date"], "left").select(
        *[lines[c] for c in lines.columns], *[F.col(f"found.{c}").alias(c) for c in VERSION_COLUMNS])


def sales_as_known(extract: DataFrame, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Monthly sales per market as known at the end of each delivery day, and
    before any delivery (``known_on`` null). ``deliveries`` hold valid staged
    lines, in order of delivery.

    Each version of a line counts from its delivery day until the day of the next
    one. Versions are summed by these two days, month and market first; only the
    sums are then repeated for every day on which they held.
    """
    kept = ("row_id", "known_on", "rank", "line")
    line = F.struct("order_date", "market", "sales", "profit").alias("line")
    rank = lambda at, delivery, place: F.struct(at.alias("at"), F.lit(delivery).alias("delivery"), place.alias("place")).alias("rank")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86400).cast("int"))
    # Of the extract's lines the first one counts.
    lines = [extract.select("row_id", F.lit(_BEFORE).cast("date").alias("known_on"),
                            rank(F.lit(None).cast("timestamp"), 0, -F.col("row_ord")), line)]
    lines += [d.select("row_id", utc_day.alias("known_on"), rank(F.col("delivered_at"), n, F.col("row_ord")), line)
              for n, d in enumerate(deliveries, 1)]
    every = reduce(DataFrame.unionByName, lines).select(*kept).where(F.col("row_id").isNotNull())
    by_day = every.groupBy("row_id", "known_on").agg(F.max_by("line", "rank").alias("line"))
    following = F.lead("known_on").over(Window.partitionBy("row_id").orderBy("known_on"))
    sums = (F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    groups = (F.year("line.order_date").cast("bigint").alias("anio"), F.month("line.order_date").cast("bigint").alias("mes"),
              F.col("line.market").alias("mercado"))
    periods = stored(by_day.select("known_on", following.alias("until"), *groups, F.lit(1).cast("bigint").alias("lines"),
                                   "line.sales", "line.profit")
                     .groupBy("known_on", "until", "anio", "mes", "mercado").agg(*sums), "sales-periods")
    days = periods.agg(F.collect_set("known_on")).scalar()  # no more than the calendar has
    held = F.filter("days", lambda day: (day >= F.col("known_on")) & (F.col("until").isNull() | (day < F.col("until"))))
    return (periods.withColumn("days", days).select(F.explode(held).alias("day"), "anio", "mes", "mercado", "lines", "sales", "profit")
            .groupBy("day", "anio", "mes", "mercado").agg(*sums)
            .select(F.nullif("day", F.lit(_BEFORE).cast("date")).alias("known_on"), "anio", "mes", "mercado", "lines", "sales", "profit"))


# ---------------------------------------------------------------- jobs

def sales_at_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid delivered line with its customer's name and segment at the
    order date, from the stored dated history of the extract's customers."""
    wh = warehouse_for(spark, source_dir)
    wh.replace({CUSTOMER_VERSIONS: customer_versions(staged_order_lines(spark, source_dir))})
    valid, _ = split_delivery(read_source(spark, source_dir, DELIVERY))
    return at_customer_version(valid.select("row_ord", "customer_id", "order_date", "sales"), wh.table(CUSTOMER_VERSIONS))


def monthly_sales_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per market as they stood at the end of each day of two deliveries."""
    valid = [split_delivery(read_source(spark, source_dir, name))[0] for name in (DELIVERY, SECOND_DELIVERY)]
    return sales_as_known(staged_order_lines(spark, source_dir), valid)
