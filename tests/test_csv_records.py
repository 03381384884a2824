"""Records of CSV lines and files: odd headers, quotes and ragged records. All contents are made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from starsmith.operators import sequences
from starsmith.sources.csv_files import read_csv_extract
from starsmith.sources.csv_lines import CsvFormatError, csv_fields, csv_records, text_records, typed_records
from starsmith.sources.extract import CSV_HEADERS

HEADER = ",".join((*CSV_HEADERS, "Notes"))


def record(name: str = "Desk", end: str = ",none") -> str:
    return f"7,O-1,3/7/2012,3/9/2012,First,C-1,Ann,Home,Rome,NA,Italy,,EU,South,P-1,Office,Desks,{name},1.50,2,0.1,-3.25,4,High{end}"


def csv_lines(spark, *lines: str, file: str = "made-up.csv"):
    return spark.createDataFrame([(file, n, bytearray(line.encode("latin-1"))) for n, line in enumerate(lines, 1)],
                                 "file_name string, line_no long, line binary")


def test_header_may_follow_blank_lines(spark):
    rows = typed_records(csv_lines(spark, "", "", HEADER, record(), "", record('"Désk, ""big"""'))).collect()
    assert sorted((r.record_no, r.row_id, r.product_name, r.sales, r.postal_code) for r in rows) == [
        (1, 7, "Desk", 1.5, None), (2, 7, 'Désk, "big"', 1.5, None)]


def test_fields_may_hold_many_quotes_and_line_breaks(spark):
    first, last = record('"' + '""' * 10_000 + ',\n,"').split("\n")
    [row] = text_records(csv_lines(spark, HEADER, first, last)).collect()
    assert row.product_name == '"' * 10_000 + ",\n,"
    assert row.order_priority == "High"


@pytest.mark.parametrize("end", ["", ",none,more"])
def test_short_and_long_records_fail_by_name(spark, tmp_path, end):
    with pytest.raises(Exception, match="file made-up.csv, record 2"):
        text_records(csv_lines(spark, HEADER, record(), record(end=end))).collect()
    (tmp_path / "made-up.csv").write_text("\n".join([HEADER, record(), record(end=end)]))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_extract(spark, str(tmp_path)).collect()


def test_missing_column_and_open_quote_fail_by_name(spark):
    with pytest.raises(CsvFormatError, match="made-up.csv: Row ID"):
        text_records(csv_lines(spark, HEADER.replace("Row ID", "Line"), record()))
    with pytest.raises(CsvFormatError, match="never ends: made-up.csv"):
        text_records(csv_lines(spark, HEADER, record('"Desk'), record()))


@pytest.mark.parametrize("bucket_bits", [2, 16])
def test_records_and_fields_match_pythons_csv_module(spark, monkeypatch, bucket_bits):
    """Random files of commas, quotes and line breaks, quotes inside unquoted fields among them."""
    for prefix in (sequences.prefix_sum, sequences.prefix_max):
        monkeypatch.setattr(prefix, "__defaults__", (True, bucket_bits))
    rng = random.Random(1)
    files = {f"f{n}": "".join(rng.choices(['"', '""', ",", "\n", "a", ' 3" tape', ',"b', '",'], k=rng.randint(1, 60))) for n in range(300)}
    expected = {}
    for name, text in files.items():
        try:
            list(csv.reader(io.StringIO(text + "\n", newline=""), strict=False))
            open_end = text.count('"') and list(csv.reader(io.StringIO(text + '\n,mark\n', newline="")))[-1:] != [["", "mark"]]
        except csv.Error:
            continue
        if not open_end:
            expected[name] = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert len(expected) > 100
    lines = [(name, n, bytearray(line.encode())) for name, text in files.items() for n, line in enumerate(text.split("\n"), 1)]
    records = csv_records(spark.createDataFrame(lines, "file_name string, line_no long, line binary")).cache()
    got: dict[str, list] = {name: [] for name in files}
    for r in records.select("file_name", "record_seq", csv_fields(F.col("text")).alias("fields")).orderBy("record_seq").collect():
        got[r.file_name].append(r.fields)
    assert {r.file_name for r in records.where("unended").collect()} == files.keys() - expected.keys()
    for name in expected:
        assert got[name] == expected[name], files[name]
