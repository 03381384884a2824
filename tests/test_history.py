"""Customer attributes at the order date, and monthly sales as known on earlier days."""

from __future__ import annotations

import datetime

from starsmith.plans import history
from starsmith.plans.loads import staged_order_lines


def test_versions_follow_changes_by_date(spark):
    date = lambda day: datetime.date(2014, 1, day)
    lines = [(1, "a", date(5), "Ann", None), (2, "a", date(2), "Ann", None), (3, "a", date(9), "Bo", None), (4, "a", date(9), "Ann", "x"),
             (5, None, date(1), "No", None), (6, "b", None, "No", None)]
    staged = spark.createDataFrame(lines, "row_ord long, customer_id string, order_date date, customer_name string, segment string")
    versions = history.customer_versions(staged)
    assert sorted(map(tuple, versions.collect())) == [("a", 1, date(2), "Ann", None), ("a", 2, date(9), "Ann", "x")]
    asked = [(1, "a", date(1)), (2, "a", date(2)), (3, "a", date(8)), (4, "a", date(9)), (5, "b", date(9)), (6, None, date(9)), (7, "a", None)]
    rows = history.at_customer_version(spark.createDataFrame(asked, "row_ord long, customer_id string, order_date date"), versions)
    assert {r.row_ord: r.version for r in rows.collect()} == {1: None, 2: 1, 3: 1, 4: 2, 5: None, 6: None, 7: None}
