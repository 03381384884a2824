"""Column expressions: missing values, strict parsing, calendar and postal codes."""

from starsmith.functions.calendar import (
    LEGACY_MISSING_POSTAL,
    POSTAL_PLACEHOLDER,
    date_parts,
    month_name,
    postal_legacy,
    postal_or_placeholder,
)
from starsmith.functions.missing import MISSING_TOKENS, is_missing, missing_kind, null_if_missing
from starsmith.functions.parsing import (
    DECIMAL_PATTERN,
    DEFAULT_DATE_FORMAT,
    INTEGER_PATTERN,
    date_ok,
    decimal_ok,
    integer_ok,
    parse_date,
    parse_double,
    parse_long,
    to_date_or_null,
    try_double,
    try_long,
)

__all__ = [
    "DECIMAL_PATTERN", "DEFAULT_DATE_FORMAT", "INTEGER_PATTERN", "LEGACY_MISSING_POSTAL",
    "MISSING_TOKENS", "POSTAL_PLACEHOLDER", "date_ok", "date_parts", "decimal_ok",
    "integer_ok", "is_missing", "missing_kind", "month_name", "null_if_missing",
    "parse_date", "parse_double", "parse_long", "postal_legacy", "postal_or_placeholder",
    "to_date_or_null", "try_double", "try_long",
]
