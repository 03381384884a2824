"""Alerts for lines without a ship date, against a plain walk over all deliveries."""

from __future__ import annotations

import datetime
import re

from starsmith.streaming import alerts
from tests.conftest import assert_same_rows, rows_of_spark


def _is_date(text):
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text or ""):
        return False
    month, day, year = map(int, text.split("/"))
    try:
        return bool(datetime.date(year, month, day))
    except ValueError:
        return False


def _expected(spark, folder):
    days = lambda n: datetime.timedelta(days=n)
    waiting, shipped, last = {}, {}, None
    for n, name in enumerate(("order_lines_delta", "order_lines_delta_2")):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            last = max(last or r.delivered_at, r.delivered_at)
            if not re.fullmatch(r"[+-]?[0-9]+", r.row_id or ""):
                continue
            (shipped if _is_date(r.ship_date) else waiting).setdefault(int(r.row_id), []).append((r.delivered_at, n, r.row_ord, r.order_id))
    firsts = {line: min(rows, key=lambda row: row[:3]) for line, rows in waiting.items()}
    return [(line, order_id, at, at + days(2)) for line, (at, _, _, order_id) in firsts.items()
            if at + days(2) <= last - days(5) and not any(row[0] <= at + days(2) for row in shipped.get(line, []))]


def test_alerts_of_two_deliveries_are_raised_once(spark, sf01):
    expected = _expected(spark, sf01)
    assert expected
    for _ in range(2):
        assert_same_rows(rows_of_spark(alerts.overdue_order_alerts(spark, sf01)), expected)


def test_a_line_shipped_in_the_next_delivery_raises_no_alert(spark, tmp_path):
    at = lambda day: datetime.datetime(2015, 1, day)
    # Invented deliveries.
    first = [(1, at(1), "1", "a", "TBD"), (2, at(1), "2", "b", None), (3, at(8), "3", "c", ""), (4, at(9), "4", "d", "13/1/2015"),
             (5, at(9), "x", "e", None), (6, at(8), "03", "f", None), (7, at(2), "1", "g", "1/2/2015")]
    second = [(1, at(10), "3", "h", "1/9/2015"), (2, at(12), "4", "i", "1/9/2015"), (3, at(20), "5", "j", None), (4, at(20), "2", "k", None)]
    for name, rows in (("order_lines_delta", first), ("order_lines_delta_2", second)):
        spark.createDataFrame(rows, "row_ord long, delivered_at timestamp, row_id string, order_id string, ship_date string").write.parquet(
            f"{tmp_path}/{name}.parquet")
    found = rows_of_spark(alerts.overdue_order_alerts(spark, str(tmp_path)))
    assert_same_rows(found, [(2, "b", at(1), at(3)), (4, "d", at(9), at(11))])
    assert_same_rows(found, _expected(spark, tmp_path))


def test_any_delivered_row_moves_the_time_on(spark, tmp_path):
    at = lambda day: datetime.datetime(2015, 1, day)
    # Invented deliveries; the latest row has no number.
    for name, rows in (("order_lines_delta", [(1, at(1), "1", "a", None)]), ("order_lines_delta_2", [(1, at(8), "x", "b", None)])):
        spark.createDataFrame(rows, "row_ord long, delivered_at timestamp, row_id string, order_id string, ship_date string").write.parquet(
            f"{tmp_path}/{name}.parquet")
    found = rows_of_spark(alerts.overdue_order_alerts(spark, str(tmp_path)))
    assert_same_rows(found, [(1, "a", at(1), at(3))])
    assert_same_rows(found, _expected(spark, tmp_path))
