"""A stored star that takes in one delivery after another, each exactly once.

Every fact row says which delivery it came from and its place there, so that
any stored row can be traced back. A delivery is one partition of every table it
adds to. The dimensions get theirs first and the fact last, so no fact row lacks
its members and the fact's partition says that the delivery is loaded. A load that
stopped halfway is simply run again; so is one that may still be running.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.plans.delivery import DELIVERY, SECOND_DELIVERY, add_members, delivery_name, split_delivery
from starsmith.plans.loads import load_star, staged_order_lines
from starsmith.plans.retail import CALENDAR, SALES
from starsmith.plans.star import build_fact
from starsmith.sources.tables import read_source, source_tag, work_root
from starsmith.sources.warehouse import Warehouse, work_warehouse

DIMENSIONS = (*(d.table for d in SALES.dimensions), CALENDAR.table)
KEYS = {**{d.table: d.key for d in SALES.dimensions}, CALENDAR.table: CALENDAR.key}
REJECTED = "rejected_lines"


def traced_fact(lines: DataFrame, dims: dict[str, DataFrame], delivery: int) -> DataFrame:
    """Fact rows of staged ``lines`` after their delivery's number and their row_ord."""
    fact = build_fact(lines, SALES, dims, dims[CALENDAR.table], extra=("row_ord",))
    return fact.select(F.lit(delivery).cast("bigint").alias("delivery"), "row_ord", *SALES.columns)


def first_load(staged: DataFrame, wh: Warehouse) -> None:
    """Build the dimensions and the fact anew from the extract, as delivery 0.
    Deliveries loaded before can be loaded again."""
    staged = stored(staged, "extract-lines", compression="zstd")
    load_star(wh.spark, staged, wh, DIMENSIONS, stage_once=False)
    wh.replace({SALES.table: traced_fact(staged, {t: wh.table(t) for t in DIMENSIONS}, 0)})


def load_delivery(raw: DataFrame, wh: Warehouse, delivery: int) -> None:
    """Add the valid lines of ``raw`` to the fact and their new members to the
    dimensions, whose stored keys stay; rejected lines go to a quarantine table."""
    load = delivery_name(raw)
    if load in wh.loads(SALES.table):
        return
    valid, rejected = split_delivery(raw)
    valid = stored(valid, "valid-lines", compression="zstd")
    wh.add(REJECTED, rejected.withColumn("delivery", F.lit(delivery)), load)
    wh.add(SALES.table, traced_fact(valid, add_members(wh, valid, load), delivery), load)


def warehouse_load_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sales fact after the extract and two deliveries."""
    wh = work_warehouse(spark, source_dir, "successive_loads")
    if not wh.has(SALES.table):
        first_load(staged_order_lines(spark, source_dir), wh)
    for number, name in enumerate((DELIVERY, SECOND_DELIVERY), 1):
        load_delivery(read_source(spark, source_dir, name), wh, number)
    return wh.table(SALES.table)


def warehouse_table_format(spark: SparkSession, source_dir: str, fmt: str = "orc") -> DataFrame:
    """Rows of each table after a refresh and after a delivery, in a warehouse
    whose tables are all stored as ``fmt``."""
    wh = work_warehouse(spark, source_dir, f"tables_as_{fmt}", fmt)
    first_load(staged_order_lines(spark, source_dir), wh)
    tables = (*DIMENSIONS, SALES.table)
    refreshed = {t: wh.table(t).count() for t in tables}
    load_delivery(read_source(spark, source_dir, DELIVERY), wh, 1)
    return spark.createDataFrame([(t, refreshed[t], wh.table(t).count()) for t in tables],
                                 "table_name string, rows_refresh long, rows_loaded long")


def load_with_retry(raw: DataFrame, wh: Warehouse, delivery: int) -> None:
    """Load a delivery while a second attempt at it runs, as a scheduler starts
    one when it has lost sight of the first. Fails only if both do."""
    with ThreadPoolExecutor(2) as pool:
        attempts = [pool.submit(load_delivery, raw, wh, delivery) for _ in range(2)]
    if all(a.exception() for a in attempts):
        attempts[0].result()


def warehouse_catalog_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Rows and largest key of each table of a catalog ``database`` after a
    refresh and a delivery whose load is retried while it still runs."""
    wh = Warehouse(spark, database or f"sales_{source_tag(source_dir)}", work_root(spark, source_dir, "catalog"))
    first_load(staged_order_lines(spark, source_dir), wh)
    load_with_retry(read_source(spark, source_dir, DELIVERY), wh, 1)
    sizes = [spark.table(f"`{wh.database}`.{t}").agg(
        F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_out"),
        (F.max(KEYS[t]) if t in KEYS else F.lit(None).cast("bigint")).alias("last_key")) for t in (*DIMENSIONS, SALES.table)]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out
