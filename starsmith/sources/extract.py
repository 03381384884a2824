"""The flat retail extract: its columns and the one-pass staging that types it.

An extract arrives as text: one line per order line, every field a string,
missing values written as tokens. ``stage_extract`` turns it into typed rows
once, so that every table of the star is built from the same snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.missing import MISSING_TOKENS, null_if_missing
from starsmith.functions.parsing import (
    DEFAULT_DATE_FORMAT,
    parse_date,
    parse_double,
    parse_long,
    to_date_or_null,
    try_double,
    try_long,
)

# The 24 source fields of an order line, in extract order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "country", "postal_code", "market",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "discount", "profit", "shipping_cost", "order_priority",
)

# Header names of the same fields in the CSV files, in the same order.
CSV_HEADERS: tuple[str, ...] = (
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "City", "State", "Country", "Postal Code", "Market",
    "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
    "Quantity", "Discount", "Profit", "Shipping Cost", "Order Priority",
)

DATE_COLUMNS: tuple[str, ...] = ("order_date", "ship_date")
DECIMAL_COLUMNS: tuple[str, ...] = ("sales", "discount", "profit", "shipping_cost")
INTEGER_COLUMNS: tuple[str, ...] = ("row_id", "quantity")

STAGED_TYPES: dict[str, str] = {
    **{c: "string" for c in SOURCE_COLUMNS},
    **{c: "date" for c in DATE_COLUMNS},
    **{c: "double" for c in DECIMAL_COLUMNS},
    **{c: "bigint" for c in INTEGER_COLUMNS},
}


class MissingColumnError(ValueError):
    """A required source column is absent."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "source") -> None:
    """Fail naming every required column that ``df`` lacks (exact names)."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(absent)}")


def parsed_field(name: str, v: Column, *, strict: bool, date_format: str) -> Column:
    """One source field whose missing-value tokens are already null, parsed
    to its staged type. ``strict`` fails the job on unparsable text;
    otherwise such text becomes null (used after validation has removed bad
    lines)."""
    if name in DATE_COLUMNS:
        return parse_date(v, name, date_format) if strict else to_date_or_null(v, date_format)
    if name in DECIMAL_COLUMNS:
        return parse_double(v, name) if strict else try_double(v)
    if name in INTEGER_COLUMNS:
        return parse_long(v, name) if strict else try_long(v)
    return v


def stage_extract(
    raw: DataFrame,
    *,
    order_col: str = "row_ord",
    keep: Sequence[str] = (),
    date_format: str = DEFAULT_DATE_FORMAT,
    tokens: Iterable[str] = MISSING_TOKENS,
    strict: bool = True,
) -> DataFrame:
    """Typed order lines: ``order_col``, the ``keep`` columns, then the 24 fields.

    Missing-value tokens become null, all other text is kept exactly; dates
    parse with ``date_format`` and numbers strictly. Non-missing text that does
    not parse fails the job, naming the column and value. Other columns of the
    raw table (such as the source file name) are dropped.
    """
    require_columns(raw, (order_col, *keep, *SOURCE_COLUMNS))
    # Two projections: tokens to null once per field, then parsing, which
    # refers to the nulled text several times. Spark keeps them apart rather
    # than repeat the token test inside each parse.
    passthrough = [F.col(order_col), *[F.col(k) for k in keep]]
    nulled = raw.select(*passthrough, *nulled_fields(tuple(tokens)))
    return nulled.select(*passthrough, *parsed_fields(strict, date_format))


@lru_cache(maxsize=16)
def nulled_fields(tokens: tuple[str, ...]) -> tuple[Column, ...]:
    """The 24 fields with missing-value tokens as null. Expressions are built
    once per process: several hundred small ones cost the driver about a
    second to build."""
    return tuple(null_if_missing(F.col(c), tokens).alias(c) for c in SOURCE_COLUMNS)


@lru_cache(maxsize=16)
def parsed_fields(strict: bool, date_format: str) -> tuple[Column, ...]:
    """The 24 nulled fields parsed to their staged types."""
    return tuple(parsed_field(c, F.col(c), strict=strict, date_format=date_format).alias(c)
                 for c in SOURCE_COLUMNS)
