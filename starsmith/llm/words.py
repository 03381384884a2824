"""Word counts and word patterns shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words of a text, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_without(text: Column, characters: str) -> Column:
    """Code points of a text other than ``characters``."""
    return F.length(F.translate(text, characters, "")).cast("long")


def split_words(data: bytes, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of UTF-8 text whose separators are all spaces, in lists that
    each cover about ``block`` bytes, so a very long text needs little memory."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + block)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop
