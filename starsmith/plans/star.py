"""Declarative star schema: dimensions, a date dimension and a fact.

A ``Dimension`` names its natural key, its first-wins attributes and the
normalisers applied to source columns; the same normalisers run on both sides
of the fact's lookup, so a key is always compared in one form. A
``DateDimension`` lists the date columns (roles) it serves. A ``Fact`` lists
its lookups, pass-through columns and measures.

The builders take a staged ``DataFrame`` (see ``stage_extract``) that carries a
unique order column, and return plain ``DataFrame`` plans; nothing is
collected or cached here.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.calendar import date_parts, month_name
from starsmith.operators.keys import FIRST_ORDER, dense_key, first_wins
from starsmith.operators.lookups import lookup_key

Normaliser = Callable[[Column], Column]


@dataclass(frozen=True)
class Dimension:
    """An attribute dimension.

    ``natural`` and ``attributes`` are ``(source column, output name)`` pairs.
    With no attributes the dimension is the set of distinct natural keys (a
    junk or location dimension).
    """

    table: str
    key: str
    natural: tuple[tuple[str, str], ...]
    attributes: tuple[tuple[str, str], ...] = ()
    normalisers: Mapping[str, Normaliser] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.key, *(o for _, o in self.natural), *(o for _, o in self.attributes)]

    def natural_expr(self, df: DataFrame) -> list[Column]:
        """The natural key of each row of a staged table, normalised and
        named with the dimension's output names."""
        out = []
        for src, name in self.natural:
            c = df[src]
            norm = self.normalisers.get(src)
            out.append((norm(c) if norm else c).alias(name))
        return out


@dataclass(frozen=True)
class DateDimension:
    """A date dimension shared by several date columns of the fact.

    ``roles`` maps each source date column to the fact's key column.
    """

    table: str
    key: str
    roles: tuple[tuple[str, str], ...]
    date: str = "fecha_completa"
    year: str = "anio"
    month: str = "mes"
    day: str = "dia"
    month_name: str = "mes_nombre"

    @property
    def columns(self) -> list[str]:
        return [self.key, self.date, self.year, self.month, self.day, self.month_name]


@dataclass(frozen=True)
class Fact:
    """A fact table: one row per staged row.

    ``key_order`` fixes the output order of the foreign keys; ``passthrough``
    and ``measures`` are ``(source column, output name)`` pairs.
    """

    table: str
    dimensions: tuple[Dimension, ...]
    dates: DateDimension
    key_order: tuple[str, ...]
    passthrough: tuple[tuple[str, str], ...]
    measures: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [*self.key_order, *(o for _, o in self.passthrough), *(o for _, o in self.measures)]


def build_dimension(staged: DataFrame, dim: Dimension, order_col: str = "row_ord") -> DataFrame:
    """One row per natural key (nulls equal), attributes from its first row,
    keys 1..N by first appearance."""
    attrs = [staged[src].alias(name) for src, name in dim.attributes]
    members = first_wins(staged, dim.natural_expr(staged), attrs, order_col)
    return dense_key(members, FIRST_ORDER, dim.key).select(*dim.columns)


def observed_dates(staged: DataFrame, cal: DateDimension) -> DataFrame:
    """Distinct non-null dates over all role columns, read in one scan."""
    all_dates = F.explode(F.array(*[staged[src] for src, _ in cal.roles]))
    return staged.select(all_dates.alias(cal.date)).where(F.col(cal.date).isNotNull()).distinct()


def number_dates(dates: DataFrame, cal: DateDimension) -> DataFrame:
    """Keys 1..N in calendar order plus the calendar attributes."""
    ordered = dates.withColumn("_day", F.unix_date(F.col(cal.date)).cast("bigint"))
    numbered = dense_key(ordered, "_day", cal.key)
    d = F.col(cal.date)
    parts = date_parts(d)
    return numbered.select(
        cal.key, cal.date,
        parts["year"].alias(cal.year), parts["month"].alias(cal.month),
        parts["day"].alias(cal.day), month_name(d).alias(cal.month_name),
    )


def build_date_dimension(staged: DataFrame, cal: DateDimension) -> DataFrame:
    """Observed dates only (no gap filling), keys in ascending date order."""
    return number_dates(observed_dates(staged, cal), cal)


def build_fact(staged: DataFrame, fact: Fact, dims: Mapping[str, DataFrame],
               dates: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Swap natural keys for surrogate keys; one output row per staged row.

    ``dims`` maps a dimension's table name to its built or stored table; only
    its key and natural-key columns are read. Lookups are null-safe left
    joins, so a missing member gives a null key and never drops the row. The
    dimensions with the longest natural keys come first: later joins then move
    their surrogate keys instead.
    ``extra`` source columns are kept after the fact's own columns.
    """
    row = staged
    for dim in sorted(fact.dimensions, key=lambda d: -len(d.natural)):
        row = lookup_key(row, dims[dim.table], dim)
    for src, key in fact.dates.roles:
        role = dates.select(F.col(fact.dates.date).alias(f"_{key}_date"), F.col(fact.dates.key).alias(key))
        row = row.join(role, row[src] == role[f"_{key}_date"], "left").drop(f"_{key}_date")
    return row.select(
        *fact.key_order,
        *(row[src].alias(name) for src, name in fact.passthrough),
        *(row[src].alias(name) for src, name in fact.measures),
        *extra,
    )


def build_star(staged: DataFrame, fact: Fact, order_col: str = "row_ord") -> dict[str, DataFrame]:
    """All dimension tables and the fact, as plans over one staged input."""
    tables: dict[str, DataFrame] = {
        dim.table: build_dimension(staged, dim, order_col) for dim in fact.dimensions
    }
    tables[fact.dates.table] = build_date_dimension(staged, fact.dates)
    tables[fact.table] = build_fact(staged, fact, tables, tables[fact.dates.table])
    return tables

