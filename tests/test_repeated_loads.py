"""Stored tables over several deliveries, repeated runs and jobs side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starsmith.functions.parsing import decimal_ok, integer_ok
from starsmith.plans import report_jobs
from starsmith.plans.loads import export_months, integrity_checks, load_star, staged_order_lines
from starsmith.plans.retail import TABLES
from starsmith.sources.warehouse import Warehouse


@pytest.fixture
def deliver(spark, sf001, tmp_path):
    """A source folder, and a function that puts the first or second delivery in it."""
    source = str(tmp_path / "source")
    spark.read.parquet(f"{sf001}/order_lines.parquet").write.parquet(f"{source}/order_lines.parquet")

    def put(name: str) -> str:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.mode("overwrite").parquet(f"{source}/order_lines_delta.parquet")
        return source

    return put


def test_jobs_that_publish_side_by_side_keep_each_others_tables(spark, tmp_path):
    wh = Warehouse(spark, "side_by_side", str(tmp_path / "wh"))
    path = wh.write("slow", spark.range(3))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(lambda n: wh.replace({f"t{n}": spark.range(n + 1)}), range(5)))
    wh.publish({"slow": path})
    assert {t: wh.table(t).count() for t in ("slow", *(f"t{n}" for n in range(5)))} == {"slow": 3} | {f"t{n}": n + 1 for n in range(5)}
    wh.replace({"t0": spark.range(9)})
    assert spark.sql("SELECT count(*) FROM side_by_side.t0").first()[0] == 9 and wh.table("slow").count() == 3


def test_a_load_counts_once_however_it_is_named(spark, tmp_path):
    wh = Warehouse(spark, "named_loads", str(tmp_path / "it's a wh"))
    wh.replace({"t": spark.range(2)})
    for load in ("it's 5% + a/b=c", "é", "it's 5% + a/b=c"):
        wh.add("t", spark.range(10, 13), load)
    assert wh.table("t").count() == 8 and wh.loads("t") == {"extract", "it's 5% + a/b=c", "é"}
    assert wh.without_load("t", "é").count() == 5 and wh.of_load("t", "é").count() == 3
    with pytest.raises(AssertionError, match="not published"):
        wh.replace({"t": spark.range(4)}, check=[("t", 5)])
    assert wh.table("t").columns == ["id"] and wh.table("t").count() == 8


def test_integrity_report_counts_bad_rows_not_distances(spark, sf001, tmp_path):
    wh = Warehouse(spark, "integrity", str(tmp_path / "wh"))
    staged = staged_order_lines(spark, sf001)
    load_star(spark, staged, wh)
    tables = {t: wh.table(t) for t in TABLES}
    last = tables["d_cliente"].count()
    key = F.when(F.col("id_cliente") == last, 999_999).otherwise(F.col("id_cliente"))
    tables["d_cliente"] = tables["d_cliente"].withColumn("id_cliente", key.cast("bigint"))
    found = {r.check: r.violations for r in integrity_checks(staged, tables).collect()}
    assert found["dense_keys:d_cliente"] == 1 and found["dense_keys:d_producto"] == 0
    assert found["foreign_key:id_cliente"] > 0


@pytest.mark.parametrize("report, joins", [("order_totals", 0), ("rollup_sales_geography", 0), ("monthly_sales_by_category", 1),
                                           ("repeat_purchase_rate", 1), ("cube_segment_category", 2)])
def test_reports_join_only_what_they_read(spark, sf001, report, joins):
    plan = getattr(report_jobs, report)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == joins


def test_numbers_do_not_end_in_a_line_break(spark):
    row = spark.createDataFrame([("12\n",)], "v string").select(decimal_ok(F.col("v")), integer_ok(F.col("v"))).first()
    assert tuple(row) == (False, False)


def test_export_replaces_only_the_months_of_a_run(spark, tmp_path):
    path, columns = str(tmp_path / "exports"), "sale int, anio int, mes int"
    first = [(1, 2014, 1), (2, 2014, 2), (3, 2014, 2), (4, None, None)]
    second = [(5, 2014, 2), (6, 2015, 1)]
    assert export_months(spark.createDataFrame(first, columns), path).count() == 4
    assert sorted(map(tuple, export_months(spark.createDataFrame(second, columns), path).collect())) == second
    export_months(spark.createDataFrame([], columns), path)
    got = {tuple(r) for r in spark.read.parquet(path).select("sale", "anio", "mes").collect()}
    assert got == {(1, 2014, 1), (4, None, None), *second}
