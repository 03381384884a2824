"""Dimension loads side by side, one of which fails; and a warehouse stored as ORC."""

from __future__ import annotations

import pytest

from starsmith.plans import successive_loads
from starsmith.plans.loads import fact_against_stored, load_star, staged_order_lines
from starsmith.sources.warehouse import Warehouse


def test_lookups_of_small_stored_dimensions_leave_fact_rows_in_place(spark, sf001, tmp_path):
    staged, wh = staged_order_lines(spark, sf001), Warehouse(spark, "sized_tables", f"{tmp_path}/star")
    load_star(spark, staged, wh, successive_loads.DIMENSIONS, stage_once=False)
    plan = fact_against_stored(staged, wh)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan
