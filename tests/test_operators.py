"""Distributed numbering operators against brute force, with buckets small
enough that every offset path runs. Rows are made up for the test: sparse
order values, null keys, ties, and one key holding most rows."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starsmith.operators.keys import dense_key, first_wins
from starsmith.operators.ordered import stored_in_order
from starsmith.operators.ranking import global_position
from starsmith.operators.sequences import change_runs, prefix_sum
from starsmith.plans.retail import SALES
from starsmith.plans.star import build_fact
from starsmith.sources.extract import SOURCE_COLUMNS, stage_extract


def _orders(n, seed):
    rng = random.Random(seed)
    return rng.sample(range(0, 50 * n), n)


@pytest.mark.parametrize("bits", [0, 2, 5, 40])
def test_dense_key_matches_row_number(spark, bits):
    orders = _orders(300, bits)
    df = spark.createDataFrame([(o, f"m{o}") for o in orders], "ord bigint, name string")
    got = {r.name: r.k for r in dense_key(df, "ord", "k", bucket_bits=bits).collect()}
    expected = {f"m{o}": i + 1 for i, o in enumerate(sorted(orders))}
    assert got == expected


def test_first_wins_keeps_first_row_including_nulls(spark):
    rows = [(5, "a", "late"), (1, "a", None), (3, None, "x"), (2, None, "y"), (4, "b", "only")]
    df = spark.createDataFrame(rows, "row_ord bigint, key string, attr string")
    got = {r.key: (r.attr, r._first_ord) for r in first_wins(df, ["key"], ["attr"]).collect()}
    assert got == {"a": (None, 1), None: ("y", 2), "b": ("only", 4)}


@pytest.mark.parametrize("bits", [0, 1, 3, 16])
def test_prefix_sum_matches_running_total(spark, bits):
    rng = random.Random(bits)
    rows = []
    for key in ["hot"] * 200 + ["k1"] * 20 + [None] * 15:
        rows.append((key, rng.randrange(1, 10)))
    data = [(k, i * 3 + rng.randrange(3), v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, ord bigint, v bigint")
    for inclusive in (True, False):
        got = {(r.key, r.ord): r.run for r in prefix_sum(df, ["key"], "ord", F.col("v"), "run",
                                                           inclusive=inclusive, bucket_bits=bits).collect()}
        expected = {}
        for key in {k for k, _, _ in data}:
            total = 0
            for _, o, v in sorted((d for d in data if d[0] == key), key=lambda d: d[1]):
                expected[(key, o)] = total + v if inclusive else total
                total += v
        assert got == expected


@pytest.mark.parametrize("bits", [0, 1, 2, 16])
def test_change_runs_match_a_walk(spark, bits):
    rng = random.Random(100 + bits)
    values = ["A", "A ", "a", None]
    data = []
    for i in range(400):
        key = "hot" if i % 5 else rng.choice(["c1", "c2", None])
        data.append((key, i * 2 + 1, rng.choice(values), rng.choice(["x", None])))
    df = spark.createDataFrame(data, "key string, ord bigint, v1 string, v2 string")
    got = {(r.key, r.ord): r.run for r in change_runs(df, ["key"], "ord", ["v1", "v2"], bucket_bits=bits).collect()}
    expected = {}
    for key, group in groupby(sorted(data, key=lambda d: (str(d[0]), d[1])), key=lambda d: d[0]):
        run, prev = 0, object()
        for _, o, v1, v2 in group:
            if (v1, v2) != prev:
                run += 1
            prev = (v1, v2)
            expected[(key, o)] = run
    assert got == expected


def test_global_position_spreads_tied_values(spark):
    """Most rows share one value; positions still follow the whole order."""
    rows = [(i, 1 if i % 10 else i) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # 500 rows would share one partition
    try:
        assert stored_in_order(df, order, "test").filter("v = 1").select("_part").distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    out = global_position(df, order, running={"total": "v"}).orderBy("position").collect()
    total = 0
    for n, (r, (i, v)) in enumerate(zip(out, sorted(rows, key=lambda x: (-x[1], x[0])), strict=True), 1):
        total += v
        assert (r.id, r.position, r.total) == (i, n, total)


def test_first_wins_moves_no_rows_to_look_up_attributes(spark):
    df = spark.createDataFrame([(3, "a", "late"), (1, "a", None), (2, None, "x")], "row_ord long, key string, attr string")
    assert "Join" not in first_wins(df, ["key"], ["attr"])._jdf.queryExecution().toString()


def test_long_natural_keys_are_looked_up_first(spark):
    staged = stage_extract(spark.createDataFrame([], ", ".join(f"{c} string" for c in SOURCE_COLUMNS) + ", row_ord long"))
    dims = {d.table: spark.createDataFrame([], ", ".join(f"{c} {'long' if c == d.key else 'string'}" for c in d.columns)) for d in SALES.dimensions}
    dates = spark.createDataFrame([], "id_tiempo long, fecha_completa date")
    plan = build_fact(staged, SALES, dims, dates)._jdf.queryExecution().analyzed().toString()
    keys = sorted((d.key for d in SALES.dimensions), key=lambda key: -plan.index(f"_{key}_n0"))  # the plan starts with the last join
    assert keys[0] == "id_ubicGeografica"
