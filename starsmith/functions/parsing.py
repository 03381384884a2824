"""Strict parsing of text fields into dates and numbers.

Every function here builds a JVM-side ``Column`` expression, so parsing runs
inside whole-stage code generation. Two flavours exist for each type:

* ``*_ok`` predicates, used to validate a delivery and route bad lines away;
* ``parse_*`` expressions that fail the job (``raise_error``) on text that does
  not parse, naming the column and the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DATE_FORMAT = "M/d/yyyy"

# A decimal number: optional sign, digits with at most one point, optional
# exponent. No spaces, thousands separators or currency signs. Patterns end with
# \z, as $ would also accept a line break at the end.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Text shape of a date for the formats built from single letters M, d, yyyy:
# each letter field is one or two digits, the year exactly four.
_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z",
    "M-d-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z",
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
}


def to_date_or_null(c: Column, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """The date written in ``c`` under ``fmt``; null when it is not one.

    Spark's parser rejects impossible calendar dates (``2/30/2012``); the shape
    check additionally rejects two-digit years and padded text.
    """
    parsed = F.try_to_date(c, fmt)
    shape = _SHAPES.get(fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def date_ok(c: Column, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    return to_date_or_null(c, fmt).isNotNull()


def decimal_ok(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def integer_ok(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def _fail(what: str, name: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"unparsable {what} in column {name}: '"), c, F.lit("'")))


def parse_date(c: Column, name: str, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """Date from text; null stays null, text that is not a date fails the job."""
    parsed = to_date_or_null(c, fmt)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed).otherwise(_fail(f"date (format {fmt})", name, c))


def parse_double(c: Column, name: str) -> Column:
    """Double from decimal text; null stays null, other text fails the job."""
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        decimal_ok(c), c.try_cast("double")).otherwise(_fail("decimal number", name, c))


def parse_long(c: Column, name: str) -> Column:
    """Long from whole-number text; null stays null, other text fails the job."""
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        integer_ok(c), c.try_cast("bigint")).otherwise(_fail("whole number", name, c))


def try_double(c: Column) -> Column:
    """Double from decimal text, null for anything else."""
    return F.when(decimal_ok(c), c.try_cast("double"))


def try_long(c: Column) -> Column:
    """Long from whole-number text, null for anything else."""
    return F.when(integer_ok(c), c.try_cast("bigint"))
