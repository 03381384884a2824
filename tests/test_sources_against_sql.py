"""Profiling and CSV jobs against plain SQL, and CSV parsing against Python's csv module."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import duckdb
import pytest

from starsmith.functions.missing import MISSING_TOKENS
from starsmith.plans import source_checks
from starsmith.sources.extract import CSV_HEADERS, SOURCE_COLUMNS
from tests.conftest import assert_same_rows

JOBS = ["missing_value_profile", "duplicate_source_rows", "product_attribute_conflicts",
        "customer_attribute_conflicts", "unresolved_fact_keys", "csv_header_drift"]


def _python_records(source_dir):
    """Records of each CSV file parsed by Python's csv module (blank lines skipped)."""
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{source_dir}/extract_csv_lines.parquet')"
    ).fetchall()
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, bytes(line).decode("latin-1")))
    out = []
    for name, lines in files.items():
        text = "\n".join(t for _, t in sorted(lines))
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        header = records[0]
        for i, rec in enumerate(records[1:], start=1):
            values = {h: v for h, v in zip(header, rec)}
            fields = [values[h] for h in CSV_HEADERS]
            out.append((name, i, *[None if v in MISSING_TOKENS else v for v in fields]))
    return out


def test_ingest_matches_python_csv(spark, sf001):
    df = source_checks.ingest_csv_extract(spark, sf001)
    text_cols = [c for c in SOURCE_COLUMNS if c in ("order_id", "customer_name", "product_name", "segment",
                                                   "postal_code", "city")]
    got = [(r["file_name"], r["record_no"], *[r[c] for c in text_cols]) for r in df.collect()]
    idx = [2 + SOURCE_COLUMNS.index(c) for c in text_cols]
    expected = [(r[0], r[1], *[r[i] for i in idx]) for r in _python_records(sf001)]
    assert_same_rows(got, expected, "ingest_csv_extract")


def test_csv_scan_matches_python_csv(spark, sf001):
    from starsmith.plans import steps

    df = steps.scan_csv_latin1(spark, sf001)
    got = [(r["file_name"], r["record_no"], *[None if r[h] in MISSING_TOKENS else r[h] for h in CSV_HEADERS])
           for r in df.collect()]
    assert_same_rows(got, _python_records(sf001), "scan_csv_latin1")


def test_refresh_from_csv_counts_match_python(spark, sf001):
    records = _python_records(sf001)
    idx = {c: 2 + SOURCE_COLUMNS.index(c) for c in SOURCE_COLUMNS}

    def dates(rec):
        import datetime as dt

        out = []
        for c in ("order_date", "ship_date"):
            if rec[idx[c]] is not None:
                m, d, y = rec[idx[c]].split("/")
                out.append(dt.date(int(y), int(m), int(d)))
        return out

    geo = ("region", "country", "state", "city", "market")
    expected = {
        "d_producto": len({r[idx["product_id"]] for r in records}),
        "d_cliente": len({r[idx["customer_id"]] for r in records}),
        "d_ubic_geo": len({(*[r[idx[c]] for c in geo], r[idx["postal_code"]] or "N/A") for r in records}),
        "d_detalle_orden": len({(r[idx["ship_mode"]], r[idx["order_priority"]]) for r in records}),
        "d_tiempo": len({d for r in records for d in dates(r)}),
        "h_ventas": len(records),
    }
    audit = {r.table_name: (r.rows_in, r.rows_out)
             for r in source_checks.warehouse_refresh_from_csv(spark, sf001).collect()}
    assert audit == {t: (len(records), n) for t, n in expected.items()}


def test_integrity_report_is_clean(spark, sf001):
    from starsmith.plans import loads

    rows = {r.check: r.violations for r in loads.star_integrity_report(spark, sf001).collect()}
    tables = ["d_producto", "d_cliente", "d_ubic_geo", "d_detalle_orden", "d_tiempo"]
    keys = ["id_fecha_orden", "id_fecha_envio", "id_producto", "id_cliente", "id_detalle_orden",
            "id_ubicGeografica"]
    expected = {"fact_rows", "round_trip", *[f"dense_keys:{t}" for t in tables],
                *[f"natural_key:{t}" for t in tables], *[f"foreign_key:{k}" for k in keys]}
    assert set(rows) == expected
    assert all(v == 0 for v in rows.values())


def test_integrity_report_catches_a_broken_star(spark, sf001):
    from pyspark.sql import functions as F

    from starsmith.plans import loads
    from starsmith.plans.retail import sales_star

    staged = loads.staged_order_lines(spark, sf001)
    tables = sales_star(staged)
    # Deliberately corrupted keys, made up for the test.
    tables["h_ventas"] = tables["h_ventas"].withColumn(
        "id_producto", F.when(F.col("id_producto") == 1, F.lit(10_000)).otherwise(F.col("id_producto")))
    tables["d_cliente"] = tables["d_cliente"].withColumn(
        "id_cliente", F.when(F.col("id_cliente") == 2, F.lit(1)).otherwise(F.col("id_cliente")))
    rows = {r.check: r.violations for r in loads.integrity_checks(staged, tables).collect()}
    assert rows["foreign_key:id_producto"] > 0
    assert rows["dense_keys:d_cliente"] > 0
    assert rows["round_trip"] > 0
    assert rows["fact_rows"] == 0
