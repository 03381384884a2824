"""Landed CSV files against Python's csv module, and files that arrive later."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from starsmith.operators.quality import field_problems
from starsmith.plans import landing
from starsmith.sources.extract import CSV_HEADERS, SOURCE_COLUMNS, stage_extract
from starsmith.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, rows_of_spark


def expected_lines(spark, lines):
    """Typed rows of the sound records, and (file, record) of those with a wrong shape."""
    texts: dict[str, list[str]] = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        texts.setdefault(r.file_name, []).append(bytes(r.line).decode("latin-1"))
    rows, shapes = [], set()
    for name, parts in texts.items():
        text = "\n".join(parts)
        header, *records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if set(CSV_HEADERS) - set(header):
            shapes.add((name, None))
            continue
        for n, record in enumerate(records, 1):
            if len(record) != len(header) or (n == len(records) and text.count('"') % 2):
                shapes.add((name, n))
            else:
                rows.append((name, n, *[record[header.index(h)] for h in CSV_HEADERS]))
    raw = spark.createDataFrame(rows, ", ".join(["file_name string", "record_no long", *[f"{c} string" for c in SOURCE_COLUMNS]]))
    valid = raw.where(F.size(field_problems()) == 0)
    return stage_extract(valid, order_col="record_no", keep=("file_name",)).select("file_name", "record_no", *SOURCE_COLUMNS), shapes


def test_each_file_is_loaded_once_and_damage_is_set_aside(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/landed_csv_lines.parquet")
    expected, shapes = expected_lines(spark, lines)
    wh = Warehouse(spark, "landed_files", f"{tmp_path}/landing")
    first = lines.select("file_name").distinct().orderBy("file_name").limit(3)
    landing.load_landed(lines.join(first, "file_name"), wh)
    some = wh.table(landing.LOADED).count()
    for _ in range(2):
        landing.load_landed(lines, wh)
        assert_same_rows(rows_of_spark(wh.table(landing.LOADED)), rows_of_spark(expected))
    assert 0 < some < expected.count()
    aside = wh.table(landing.SET_ASIDE)
    wrong = aside.where(F.arrays_overlap("reasons", F.array(*map(F.lit, ("missing_column", "unended_quote", "field_count")))))
    assert {(r.file_name, r.record_no) for r in wrong.collect()} == shapes
    assert aside.count() > len(shapes)
