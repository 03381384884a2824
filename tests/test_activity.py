"""Estimated active customers against exact counts."""

from __future__ import annotations

import datetime
from collections import defaultdict

from starsmith.plans import activity
from starsmith.plans.report_jobs import star_lines
from starsmith.sources.warehouse import work_warehouse


def _assert_near(found, lines):
    on_day = defaultdict(lambda: defaultdict(set))
    for customer, market, day in lines:
        if customer is not None and day is not None:
            on_day[True, None][day].add(customer)
            if market is not None:
                on_day[False, market][day].add(customer)
    first, last = min(on_day[True, None]), max(on_day[True, None])
    rows = {((r.all_markets, r.mercado), r.day): r for r in found.collect()}
    assert len(rows) == found.count() == len(on_day) * ((last - first).days + 1)
    for (group, day), row in rows.items():
        for length in activity.PERIODS:
            exact = len(set().union(*(on_day[group].get(day - datetime.timedelta(days=n), ()) for n in range(length))))
            assert abs(row[f"active_{length}"] - exact) <= max(1, 0.05 * exact), (group, day, length)


def test_active_customers_of_the_extract(spark, sf001):
    lines = star_lines(spark, sf001, customers=True).select("cliente_ID", "mercado", "order_date").collect()
    _assert_near(activity.customer_sketches_by_day(spark, sf001), lines)


def test_a_later_load_only_adds_its_own_sketches(spark, tmp_path):
    date = lambda n: datetime.date(2014, 1, 1) + datetime.timedelta(days=n)
    lines = [("a", "EU", date(0)), ("b", None, date(3)), (None, "EU", date(4)), ("c", "US", None), ("a", "US", date(40)), ("a", "EU", date(6))]
    later = [("d", "EU", date(6)), ("a", "EU", date(41)), ("d", "EU", date(6))]
    wh = work_warehouse(spark, str(tmp_path), "activity_test")
    for load, rows in (("first", lines), ("second", later)):
        frame = spark.createDataFrame(rows, "cliente_ID string, mercado string, order_date date")
        wh.add(activity.DAILY_CUSTOMERS, activity.daily_customers(frame), load)
    _assert_near(activity.active_customers(wh.table(activity.DAILY_CUSTOMERS)), lines + later)
    assert activity.active_customers(wh.table(activity.DAILY_CUSTOMERS).limit(0)).count() == 0
