"""The star built from small CSV files made up for the test, with
hand-derived expected rows: accents, doubled quotes, a leading zero, a token,
conflicting attributes, a null in the winning row, null keys, a leap day, a
missing date and a duplicate row."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from starsmith.plans.loads import load_star
from starsmith.plans.retail import sales_star, GEOGRAPHY_LEGACY_POSTAL
from starsmith.plans.star import build_dimension
from starsmith.sources.csv_files import read_csv_extract
from starsmith.sources.extract import MissingColumnError
from starsmith.sources.warehouse import Warehouse

HEADER = ("Order ID,Order Date,Ship Date,Ship Mode,Order Priority,Customer ID,Customer Name,Segment,"
          "Region,Country,State,City,Market,Postal Code,Product ID,Product Name,Category,Sub-Category,"
          "Sales,Quantity,Discount,Profit,Shipping Cost")
# Made-up order lines for the test.
ROWS = [
    'O-1,3/7/2012,3/9/2012,Standard,High,C-9,José Peña,Consumer,East,US,MA,Boston,US,02134,P-9,"Desk, 5"" oak",Furniture,Tables,100.5,2,0.1,20.25,5.0',
    "O-1,3/7/2012,3/9/2012,Standard,High,C-9,Jose Pena,Corporate,East,US,MA,Boston,US,02134,P-1,,Office,Paper,10.0,1,0.0,-1.5,0.5",
    "O-2,12/31/2011,3/7/2012,Express,Low,C-2,Zoë,Consumer,South,ES,NA,Cádiz,EU,,P-1,Ream,Office,Paper,30.0,3,0.0,6.0,1.0",
    "O-3,2/29/2012,,Express,,C-2,Zoë,Consumer,South,ES,NA,Cádiz,EU,,,Mystery,Office,Misc,7.0,1,0.5,0.0,0.25",
    "O-3,2/29/2012,,Express,,C-2,Zoë,Consumer,South,ES,NA,Cádiz,EU,,,Mystery,Office,Misc,7.0,1,0.5,0.0,0.25",
]


def write_csv(lines, header=HEADER, name="extract.csv", folder=None):
    folder = folder or tempfile.mkdtemp(prefix="golden-")
    with open(f"{folder}/{name}", "w", encoding="latin-1", newline="\n") as f:
        f.write("\n".join([header, *lines]) + "\n")
    return folder


def tables(spark, staged):
    return {t: sorted(tuple(r) for r in df.collect()) for t, df in sales_star(staged).items()}


EXPECTED = {
    "d_producto": [(1, "P-9", 'Desk, 5" oak', "Furniture", "Tables"), (2, "P-1", None, "Office", "Paper"),
                   (3, None, "Mystery", "Office", "Misc")],
    "d_cliente": [(1, "C-9", "José Peña", "Consumer"), (2, "C-2", "Zoë", "Consumer")],
    "d_ubic_geo": [(1, "East", "US", "MA", "Boston", "US", "02134"), (2, "South", "ES", None, "Cádiz", "EU", "N/A")],
    "d_detalle_orden": [(1, "Standard", "High"), (2, "Express", "Low"), (3, "Express", None)],
    "d_tiempo": [(1, dt.date(2011, 12, 31), 2011, 12, 31, "December"), (2, dt.date(2012, 2, 29), 2012, 2, 29, "February"),
                 (3, dt.date(2012, 3, 7), 2012, 3, 7, "March"), (4, dt.date(2012, 3, 9), 2012, 3, 9, "March")],
}
FACT_KEYS = sorted([(3, 4, 1, 1, 1, 1, "O-1"), (3, 4, 2, 1, 1, 1, "O-1"), (1, 3, 2, 2, 2, 2, "O-2"),
                    (2, None, 3, 2, 3, 2, "O-3"), (2, None, 3, 2, 3, 2, "O-3")])


def check_golden(got):
    for t, rows in EXPECTED.items():
        assert got[t] == sorted(rows), t
    assert sorted(r[:7] for r in got["h_ventas"]) == FACT_KEYS


def test_golden_csv(spark):
    check_golden(tables(spark, read_csv_extract(spark, write_csv(ROWS))))


def test_reordered_and_extra_columns(spark):
    cols = HEADER.split(",")
    order = list(reversed(range(len(cols))))
    import csv
    import io

    def reorder(line):
        fields = next(csv.reader(io.StringIO(line)))
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([fields[i] for i in order] + ["a note, made up"])
        return out.getvalue()

    header = ",".join([cols[i] for i in order] + ["Notes"])
    folder = write_csv([reorder(r) for r in ROWS], header=header)
    check_golden(tables(spark, read_csv_extract(spark, folder)))


def test_split_over_two_files_and_tiny_splits(spark):
    folder = write_csv(ROWS[:2], name="a.csv")
    write_csv(ROWS[2:], name="b.csv", folder=folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        check_golden(tables(spark, read_csv_extract(spark, folder)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_column_is_named(spark):
    header = HEADER.replace(",Segment", "")
    lines = [",".join(r.split(",")[:7] + r.split(",")[8:]) for r in ROWS[2:3]]
    with pytest.raises(MissingColumnError, match="Segment"):
        read_csv_extract(spark, write_csv(lines, header=header))


def test_bad_number_fails(spark):
    bad = ROWS[2].replace(",30.0,", ",$30,")  # a made-up malformed amount
    with pytest.raises(Exception, match="sales"):
        read_csv_extract(spark, write_csv([bad])).collect()


def test_day_first_dates_need_the_format(spark):
    # A made-up line with day-first dates.
    day_first = ["O-9,31-07-2012,2-8-2012,Express,Low,C-2,Zoë,Consumer,South,ES,NA,Cádiz,EU,,P-1,Ream,Office,Paper,1,1,0,0,0"]
    folder = write_csv(day_first)
    with pytest.raises(Exception, match="order_date"):
        read_csv_extract(spark, folder).collect()
    got = tables(spark, read_csv_extract(spark, folder, date_format="d-M-yyyy"))
    assert [r[1] for r in got["d_tiempo"]] == [dt.date(2012, 7, 31), dt.date(2012, 8, 2)]


def test_quoted_line_break_with_multiline(spark):
    lines = [ROWS[0].replace('"Desk, 5"" oak"', '"Desk,\n5"" oak"'), *ROWS[1:]]
    got = tables(spark, read_csv_extract(spark, write_csv(lines), multiline=True))
    assert got["d_producto"][0][2] == 'Desk,\n5" oak'
    assert len(got["h_ventas"]) == 5


def test_legacy_postal_codes(spark):
    staged = read_csv_extract(spark, write_csv(ROWS))
    got = sorted(tuple(r) for r in build_dimension(staged, GEOGRAPHY_LEGACY_POSTAL).collect())
    assert [r[6] for r in got] == ["2134.0", "nan"]


def test_header_only_gives_empty_tables(spark):
    got = tables(spark, read_csv_extract(spark, write_csv([])))
    assert all(rows == [] for rows in got.values())


def test_failed_refresh_keeps_previous_tables(spark):
    wh = Warehouse(spark, "golden", tempfile.mkdtemp(prefix="golden-wh-"))
    good = read_csv_extract(spark, write_csv(ROWS))
    load_star(spark, good, wh)
    before = sorted(tuple(r) for r in wh.table("d_producto").collect())
    # A made-up unparsable order date.
    bad = read_csv_extract(spark, write_csv([ROWS[0], ROWS[1].replace("3/7/2012", "TBD")]))
    with pytest.raises(Exception):
        load_star(spark, bad, wh)
    assert sorted(tuple(r) for r in wh.table("d_producto").collect()) == before
    audit = load_star(spark, good, wh)
    assert dict((t, o) for t, _, o in audit)["h_ventas"] == 5


def test_legacy_postal_load_resolves_every_location(spark):
    wh = Warehouse(spark, "golden_legacy", tempfile.mkdtemp(prefix="golden-legacy-"))
    load_star(spark, read_csv_extract(spark, write_csv(ROWS)), wh, legacy_postal=True)
    assert sorted(r[6] for r in wh.table("d_ubic_geo").collect()) == ["2134.0", "nan"]
    assert sorted(r.id_ubicGeografica for r in wh.table("h_ventas").collect()) == [1, 1, 2, 2, 2]
