"""Calendar and postal-code expressions used by the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL_PLACEHOLDER = "N/A"
LEGACY_MISSING_POSTAL = "nan"


def month_name(d: Column) -> Column:
    """Full English month name, 'January' to 'December'.

    ``date_format(.., 'MMMM')`` is used rather than ``monthname``, which gives
    the three-letter abbreviation.
    """
    return F.date_format(d, "MMMM")


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month (1-12) and day of month as longs."""
    return {
        "year": F.year(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day": F.dayofmonth(d).cast("bigint"),
    }


def postal_or_placeholder(c: Column) -> Column:
    """Postal code kept as text (leading zeros intact); missing becomes 'N/A'."""
    return F.coalesce(c.cast("string"), F.lit(POSTAL_PLACEHOLDER))


def postal_legacy(c: Column) -> Column:
    """Postal code as a loader that reads the column as numbers prints it.

    A present code is read as a double and printed with a decimal ('02134'
    becomes '2134.0'); a missing code prints as 'nan'. Codes that are not
    numbers keep their text, as such a column would be read as text.
    """
    as_number = c.try_cast("double").cast("string")
    return F.when(c.isNull(), F.lit(LEGACY_MISSING_POSTAL)).otherwise(F.coalesce(as_number, c))
