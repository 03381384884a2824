"""Alerts for delivered order lines that stay without a ship date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.parsing import date_ok, try_long
from starsmith.sources.tables import has_committed_child, stream_source
from starsmith.streaming.deliveries import DELIVERY, SECOND_DELIVERY, sink_paths, write_batches

PATIENCE_DAYS = 2
LATENESS_DAYS = 5
_DAY = 86_400_000_000  # microseconds
_ARRIVALS = "line long, waiting struct<at: long, delivery: int, row_ord: long, order_id: string>, shipped long"


def line_events(delivered: DataFrame, delivery: int) -> DataFrame:
    """What the alerts need of each delivered line: its row_id as a whole number (or
    null), when it arrived and whether it had shipped."""
    return delivered.select(try_long(F.col("row_id")).alias("line"), F.unix_micros("delivered_at").alias("at"),
                            F.lit(delivery).alias("delivery"), "row_ord", "order_id",
                            F.coalesce(date_ok(F.col("ship_date")), F.lit(False)).alias("shipped"))


def first_arrivals(events: DataFrame) -> DataFrame:
    """Each line's first event without a ship date, and the time of its first one with it."""
    return events.where("line IS NOT NULL").groupBy("line").agg(
        F.min(F.when(~F.col("shipped"), F.struct("at", "delivery", "row_ord", "order_id"))).alias("waiting"),
        F.min(F.when(F.col("shipped"), F.col("at"))).alias("shipped"))


def overdue_lines(arrivals: DataFrame, now: int, patience_days: int = PATIENCE_DAYS, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """One alert per line of ``arrivals`` (first arrivals of any batches) that hasn't
    shipped ``patience_days`` after it first arrived without a ship date.

    An alert is decided once ``now``, the latest arrival in microseconds, is
    ``lateness_days`` past that deadline, so lines may arrive in any order within that time.
    """
    deadline = F.col("waiting.at") + patience_days * _DAY
    lines = arrivals.groupBy("line").agg(F.min("waiting").alias("waiting"), F.min("shipped").alias("shipped"))
    late = lines.where((deadline <= now - lateness_days * _DAY) & (F.col("shipped").isNull() | (F.col("shipped") > deadline)))
    return late.select(F.col("line").alias("row_id"), "waiting.order_id", F.timestamp_micros("waiting.at").alias("first_waiting"),
                       F.timestamp_micros(deadline).alias("deadline"))


def raise_alerts(spark: SparkSession, output: str) -> None:
    """Add the alerts that are decided by now and weren't raised before."""
    now = spark.read.schema("at long").parquet(f"{output}/latest").agg(F.max("at")).first()[0]
    if now is None:
        return
    alerts = overdue_lines(spark.read.schema(_ARRIVALS).parquet(f"{output}/lines"), now)
    if has_committed_child(spark, f"{output}/alerts"):
        alerts = alerts.join(spark.read.parquet(f"{output}/alerts").select("row_id"), "row_id", "left_anti")
    alerts.write.parquet(f"{output}/alerts/raised={uuid.uuid4().hex}")


def overdue_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts over two deliveries. The stream stops after the first one and goes on with
    the second; the lines' first arrivals are stored meanwhile. Each delivery has a
    checkpoint of its own, so a repeated run takes in only new files."""
    output, checkpoint = sink_paths(spark, source_dir, "overdue_order_alerts")
    for n, name in enumerate((DELIVERY, SECOND_DELIVERY), 1):
        write_batches(line_events(stream_source(spark, source_dir, name), n), output, f"{checkpoint}/{name}",
                      lambda batch, n=n: {f"lines/delivery={n}": first_arrivals(batch),
                                          f"latest/delivery={n}": batch.agg(F.max("at").alias("at"))})
        raise_alerts(spark, output)
    return spark.read.parquet(f"{output}/alerts").drop("raised")
