"""Data-quality operators: field checks, missing-value profiles, duplicates
and attribute conflicts. All are single-pass column expressions or
aggregates with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.missing import MISSING_TOKENS, is_missing
from starsmith.functions.parsing import DEFAULT_DATE_FORMAT, date_ok, decimal_ok, integer_ok

# Field checks of a delivered order line: (column, problem code).
FIELD_CHECKS: tuple[tuple[str, str], ...] = (
    ("row_id", "bad_integer"),
    ("order_id", "missing_order_id"),
    ("order_date", "bad_date"),
    ("ship_date", "bad_date"),
    ("sales", "bad_number"),
    ("quantity", "bad_integer"),
    ("discount", "bad_number"),
    ("profit", "bad_number"),
    ("shipping_cost", "bad_number"),
)


def _failed(col: str, problem: str, date_format: str, tokens: tuple[str, ...]) -> Column:
    c = F.col(col)
    missing = is_missing(c, tokens)
    if problem == "missing_order_id":
        return missing | c.rlike(r"^\s*$")
    if problem == "bad_date":
        return ~missing & ~date_ok(c, date_format)
    if problem == "bad_number":
        return ~missing & ~decimal_ok(c)
    if problem == "bad_integer":
        return ~missing & ~integer_ok(c)
    raise ValueError(f"unknown check {problem}")


def field_problems(date_format: str = DEFAULT_DATE_FORMAT,
                   tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Array of ``(column_name, problem, bad_value)`` for every failed check
    of a raw order line; empty when the line is valid."""
    tokens = tuple(tokens)
    checks = [
        F.when(_failed(col, problem, date_format, tokens),
               F.struct(F.lit(col).alias("column_name"), F.lit(problem).alias("problem"),
                        F.col(col).alias("bad_value")))
        for col, problem in FIELD_CHECKS
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def problem_codes(problems: Column) -> Column:
    """Distinct problem codes of a ``field_problems`` array, sorted."""
    return F.array_sort(F.array_distinct(F.transform(problems, lambda x: x["problem"])))


def missing_profile(raw: DataFrame, columns: Sequence[str],
                    tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Rows per (column, kind of missing value): real nulls (token null) and
    each token, matched exactly. One scan; one aggregate row, unstacked."""
    tokens = tuple(tokens)
    aggs, labels = [], []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_m{i}_null"))
        labels.append((c, None, f"_m{i}_null"))
        for j, t in enumerate(tokens):
            aggs.append(F.count_if(col == F.lit(t)).alias(f"_m{i}_{j}"))
            labels.append((c, t, f"_m{i}_{j}"))
    counts = raw.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).cast("string").alias("token"), F.col(a).alias("rows"))
        for c, t, a in labels
    ])
    return counts.select(F.inline(cells)).where(F.col("rows") > 0)


def duplicate_groups(raw: DataFrame, columns: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """Groups of two or more rows equal on ``columns`` (null equals null)."""
    groups = raw.groupBy(*columns).agg(
        F.min(order_col).alias("first_row_ord"), F.max(order_col).alias("last_row_ord"),
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_row_ord", "last_row_ord", "copies")


def attribute_conflicts(staged: DataFrame, key: str, attributes: Sequence[str],
                        first: Sequence[tuple[str, str]], order_col: str = "row_ord") -> DataFrame:
    """Non-null keys whose rows carry more than one distinct attribute tuple.

    Returns ``key``, ``variants`` (distinct tuples, null equal to null),
    ``rows`` and, for each ``(attribute, name)`` in ``first``, the attribute
    of the key's row with the smallest ``order_col``. Counting distinct
    tuples per key first keeps a heavily repeated key to one row per tuple.
    """
    per_tuple = (staged.where(F.col(key).isNotNull())
                 .groupBy(key, *attributes)
                 .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")))
    firsts = F.min(F.struct(F.col("_first"), *[F.col(a).alias(n) for a, n in first])).alias("_f")
    per_key = per_tuple.groupBy(key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"), firsts)
    return per_key.where(F.col("variants") > 1).select(
        key, "variants", "rows", *[F.col(f"_f.{n}").alias(n) for _, n in first])
