"""Sketches, sampling and basket mining against exact or brute-force results."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from starsmith.plans import baskets
from starsmith.plans.sql import statement


def _star(con):
    return con.execute(statement("sales_star_view")).fetchall()


def _apriori(transactions, min_count):
    """Brute-force frequent item sets: grow candidates level by level."""
    counts = Counter(i for t in transactions for i in t)
    level = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    found = dict(level)
    k = 1
    while level:
        k += 1
        items = sorted({i for s in level for i in s})
        cands = Counter()
        for t in transactions:
            present = sorted(t & set(items))
            for combo in combinations(present, k):
                fs = frozenset(combo)
                if all(fs - {x} in level for x in fs):
                    cands[fs] += 1
        level = {s: c for s, c in cands.items() if c >= min_count}
        found.update(level)
    return found


def _transactions(con):
    rows = con.execute(
        "SELECT orden_ID, list(DISTINCT producto_ID) FROM (" + statement("sales_star_view") + ") "
        "WHERE orden_ID IS NOT NULL AND producto_ID IS NOT NULL GROUP BY orden_ID").fetchall()
    return [frozenset(items) for _, items in rows]


def test_customers_meet_only_partners_that_can_be_among_their_best(spark):
    ranked = spark.range(1, 1001).selectExpr("'often' item_a", "concat('p', id) item_b", "1 / id score", "cast(id as int) place")
    owned = spark.range(10).selectExpr("concat('c', id) cliente_ID", "'often' item_a")
    bars = spark.createDataFrame([("c0", 0.4)], "cliente_ID string, bar double")
    assert baskets._reachable(owned, ranked, bars, 5).count() == 9 * 6 + 2
