"""Missing-value handling for raw text extracts.

Source systems write a missing field in many ways. The list below is the set
of spellings that the usual CSV readers treat as "no value"; it is matched
exactly (case-sensitive, untrimmed), so ``' NA'`` or ``'na'`` stay text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default missing-value spellings, in the order the CSV readers list them.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when ``c`` is a real null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*tokens)


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """``c`` with every missing-value token turned into a real null."""
    return F.when(~c.isin(*tokens), c)


def missing_kind(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """How a missing value is written: the token itself, SQL null (as a null
    string) for a real null, and no row-level value otherwise.

    Returns a struct ``(missing boolean, token string)`` so that a real null
    (``missing`` true, ``token`` null) differs from present text.
    """
    return F.struct(
        is_missing(c, tokens).alias("missing"),
        F.when(c.isin(*tokens), c).alias("token"),
    )
