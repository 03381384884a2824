"""Null-safe surrogate-key lookups from fact rows to a dimension.

Each lookup is a many-to-one left join, so it keeps every fact row. Natural
keys compare with ``<=>`` (null equals null), which Spark still plans as an
equi-join (broadcast or sort-merge). Both sides are projected to privately
named columns first: dimension attribute names such as ``region`` would
otherwise clash with source columns, as Spark resolves names
case-insensitively.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from starsmith.plans.star import Dimension


def lookup_key(rows: DataFrame, dim_table: DataFrame, dim: Dimension) -> DataFrame:
    """``rows`` plus ``dim.key``: the key of the member whose natural key
    equals the row's normalised natural key, null when there is none."""
    tag = f"_{dim.key}"
    probe = [f"{tag}_n{i}" for i in range(len(dim.natural))]
    build = [f"{tag}_d{i}" for i in range(len(dim.natural))]
    left = rows.select("*", *[e.alias(p) for e, p in zip(dim.natural_expr(rows), probe)])
    right = dim_table.select(
        F.col(dim.key), *[F.col(name).alias(b) for (_, name), b in zip(dim.natural, build)]
    )
    cond = [left[p].eqNullSafe(right[b]) for p, b in zip(probe, build)]
    joined = left.join(right, cond, "left")
    return joined.drop(*probe, *build)
