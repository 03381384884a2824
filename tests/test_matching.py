"""Customers with nearly equal names, against comparing every pair."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from starsmith.plans import matching
from starsmith.plans.loads import staged_order_lines
from tests.conftest import assert_same_rows, rows_of_spark


def _one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or a[same + (len(a) == len(b)):] == b[same + 1:]


def _groups(rows):
    names, group = defaultdict(set), {c: {c} for c, _, _ in rows if c is not None}
    for customer, country, name in rows:
        if None not in (customer, country, name) and matching.plain_form(name):
            names[country].add((matching.plain_form(name), customer))
    for in_country in names.values():
        for (form, a), (other, b) in combinations(sorted(in_country), 2):
            if group[a] is not group[b] and _one_apart(form, other):
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    return [(c, min(g), len(g)) for c, g in group.items()]


def test_names_one_character_apart_are_grouped(spark):
    # Invented customers.
    rows = [("c9", "FR", "Ren\u00e9 Roy"), ("c2", "FR", "RENE-ROY"), ("c5", "FR", "Rene Ray"), ("c1", "FR", "Rene Rays"), ("c3", "DE", "Rene Roy"),
            ("d1", "DE", "ab"), ("d2", "DE", "ba"), ("e1", "DE", "..."), ("e2", "DE", "?"), ("e3", None, "Rene Roy"), ("e4", "DE", None),
            (None, "FR", "Rene Roy"), ("x1", "FR", "Moved"), ("x1", "DE", "Rene Roi"), ("x2", "FR", "Move"), ("c9", "FR", "Ren\u00e9 Roy")]
    found = matching.matched_customers(spark.createDataFrame(rows, "customer_id string, country string, customer_name string"))
    assert_same_rows(rows_of_spark(found), _groups(rows))
    groups = {r.customer_id: r.group_id for r in found.collect()}
    assert groups["c9"] == groups["c1"] == "c1" and groups["c3"] == groups["x2"] == "c3"
    assert Counter(groups.values())["d1"] == Counter(groups.values())["e1"] == 1
    assert matching.matched_customers(spark.createDataFrame([], "customer_id string, country string, customer_name string")).count() == 0


def test_groups_of_the_extract(spark, sf001):
    rows = staged_order_lines(spark, sf001).select("customer_id", "country", "customer_name").distinct().collect()
    assert_same_rows(rows_of_spark(matching.customer_matching(spark, sf001)), _groups([tuple(r) for r in rows]))
