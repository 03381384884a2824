"""The dimension loads as jobs of their own, side by side, and the fact after them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.plans.loads import fact_against_stored, load_star, staged_order_lines
from starsmith.plans.retail import CALENDAR, SALES
from starsmith.sources.warehouse import Warehouse, work_warehouse

#: The fact's columns that refer to each dimension, and the dimension's key.
REFERENCES = {**{d.table: (d.key, [d.key]) for d in SALES.dimensions},
              CALENDAR.table: (CALENDAR.key, [key for _, key in CALENDAR.roles])}


def load_side_by_side(staged: DataFrame, wh: Warehouse) -> None:
    """Load every dimension in a job that publishes its own table, then the
    fact from the stored dimensions. A failed job is tried once more; if it
    fails again, so does the load, before the fact is touched."""
    def load(table: str) -> None:
        try:
            load_star(wh.spark, staged, wh, (table,), stage_once=False)
        except Exception:
            load_star(wh.spark, staged, wh, (table,), stage_once=False)

    with ThreadPoolExecutor(max_workers=len(REFERENCES)) as pool:
        list(pool.map(load, REFERENCES))
    wh.replace({SALES.table: fact_against_stored(staged, wh)})


def dangling(fact: DataFrame, members: DataFrame, key: str, columns: list[str]) -> int:
    """Non-null values of the fact's ``columns`` without a row in ``members``.
    Equal values are counted first, so few rows are looked up."""
    used = fact.select(F.explode(F.array(*columns)).alias(key)).dropna().groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return used.join(members.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def warehouse_parallel_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored table its rows, and the fact's references that lack a row in it."""
    wh = work_warehouse(spark, source_dir, "parallel_loads")
    # Parsed once for all jobs.
    load_side_by_side(stored(staged_order_lines(spark, source_dir), "parallel-lines", compression="zstd"), wh)
    fact = wh.table(SALES.table)
    rows = [(t, wh.table(t).count(), dangling(fact, wh.table(t), key, columns)) for t, (key, columns) in REFERENCES.items()]
    return spark.createDataFrame([*rows, (SALES.table, fact.count(), 0)], "table_name string, rows_out long, dangling long")
