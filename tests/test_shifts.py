"""Lasting shifts in weekly sales: planted ones are found, steady series have none."""

from __future__ import annotations

import datetime

from starsmith.plans import shifts

MONDAY = datetime.date(2013, 1, 7)


def test_planted_shifts_are_found(spark):
    noise = [-1.0, 1.0]  # a mean of 0 and a deviation of 1 over any even number of weeks
    level = lambda week: 100 if week < 40 else 104 if week < 80 else 90
    series = {"steady": lambda w: 100 + noise[w % 2], "shifting": lambda w: level(w) + noise[w % 2],
              "constant": lambda w: 7.0 if w != 30 else 8.0, "seldom": lambda w: None if w else 5.0}
    rows = [(market, MONDAY + datetime.timedelta(7 * week + week % 7), value(week)) for market, value in series.items()
            for week in range(120) if market != "seldom" or week in (0, 50)]
    # The weeks around the series are cut off by the first and last day, and so don't count.
    rows += [("steady", MONDAY - datetime.timedelta(1), 1e6), ("steady", MONDAY + datetime.timedelta(7 * 120), 1e6),
             (None, MONDAY, 1e6), ("steady", None, 1e6)]
    frame = spark.createDataFrame(rows, "mercado string, order_date date, monto_ventas double")
    found = {(r.mercado, (r.week - MONDAY).days / 7, r.direction, r.level_before) for r in shifts.weekly_level_shifts(frame).collect()}
    # 104 - 1 is 3 deviations up, less half a one: 2.5 in week 40, and 2.5 + 4.5 in week 41.
    # In week 80 a fall of 14 - 1 and more passes the threshold at once.
    # A constant series shifts in week 30; the level after it includes that week, which later weeks stay close to.
    assert {f for f in found if f[0] == "shifting"} == {("shifting", 41, "up", 100.0), ("shifting", 80, "down", 104.0)}
    assert not {f for f in found if f[0] == "steady"}
    assert min(f for f in found if f[0] == "constant") == ("constant", 30, "up", 7.0)
    assert not {f for f in found if f[0] == "seldom"}


def test_no_lines_have_no_shifts(spark):
    assert shifts.weekly_level_shifts(spark.createDataFrame([], "mercado string, order_date date, monto_ventas double")).count() == 0


def test_short_series_have_no_shifts():
    assert list(shifts.level_shifts([1.0] * 26)) == [] == list(shifts.level_shifts([]))
    assert list(shifts.level_shifts([1.0] * 26 + [0.0])) == [(26, "down", 1.0)]
