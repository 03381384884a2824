"""CSV files stored as physical lines: records, headers and typed rows.

The input has one row per physical line (``file_name``, ``line_no``, ``line``
as Latin-1 bytes). A quote opens a field only where the field starts; elsewhere in
an unquoted field it is text. A quoted field may hold a line break, so a record can
span lines, and whether a line begins a record depends on all lines before it.

Each line alone tells where it would end, inside quotes or not, from either start.
Running totals per file chain these answers, so a very large file is not held by
one task. Lines are then grouped into records (a record spans a handful of lines),
split into fields and unquoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.missing import MISSING_TOKENS
from starsmith.functions.parsing import DEFAULT_DATE_FORMAT
from starsmith.operators.ordered import stored
from starsmith.operators.sequences import prefix_max, prefix_sum
from starsmith.sources.extract import CSV_HEADERS, SOURCE_COLUMNS, stage_extract

# Text in quotes up to the quote that ends it, a whole field, and a quoted field that goes on in the next line.
_QUOTED = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+'
_OPEN = f'"{_QUOTED}\\z'


class CsvFormatError(ValueError):
    """A CSV file lacks a required header or has a ragged record."""


def decode_latin1(c: Column) -> Column:
    return F.decode(c, "ISO-8859-1")


def _unquote(f: Column) -> Column:
    parts = [F.regexp_extract(f, f'(?s)\\A"({_QUOTED})"([^,]*+)\\z', n) for n in (1, 2)]
    ended = f.rlike(f'(?s)\\A"{_QUOTED}"')
    return F.when(f.startswith('"') & ended, F.concat(F.replace(parts[0], F.lit('""'), F.lit('"')), parts[1])).otherwise(f)


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record: split on commas outside quoted fields,
    enclosing quotes removed, doubled quotes turned into one; white space kept."""
    plain = F.split(record, ",", -1)
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f'(?s),("{_QUOTED}"[^,]*+|[^,]*+)'), F.lit(1))
    return F.when(F.contains(record, F.lit('"')), F.transform(fields, _unquote)).otherwise(plain)


def _ends_quoted(line: Column) -> tuple[Column, Column]:
    """Whether the next line begins inside a quoted field, if ``line`` itself
    doesn't, and if it does."""
    from_outside = line.rlike(f"(?s)\\A(?:{_FIELD},)*+{_OPEN}")
    from_inside = line.rlike(f'(?s)\\A{_QUOTED}(?:\\z|"[^,]*+,(?:{_FIELD},)*+{_OPEN})')
    quotes = F.contains(line, F.lit('"'))
    return quotes & from_outside, ~quotes | from_inside


def _with_starts(text: DataFrame) -> DataFrame:
    """``text`` (file_name, line_no, text) with ``_inside`` and ``_inside_after``:
    whether a line begins, and ends, inside a quoted field.

    A line either ends the same way from both starts, keeps the start or turns it.
    So its start follows from the last line of the first kind before it and the
    number of turns since.
    """
    out, within = _ends_quoted(F.col("text"))
    ends = text.withColumns({"_out": out, "_in": within})
    turns = prefix_sum(ends, ["file_name"], "line_no", (F.col("_out") & ~F.col("_in")).cast("int"), "_turns")
    settled = F.when(F.col("_out") == F.col("_in"), F.col("line_no") * 2 + (F.col("_out").cast("int") + F.col("_turns")) % 2)
    last = prefix_max(turns, ["file_name"], "line_no", settled, "_settled", inclusive=False)
    before = F.col("_turns") - (F.col("_out") & ~F.col("_in")).cast("int")
    inside = last.withColumn("_inside", (F.col("_settled") + before) % 2 == 1)
    after = F.when(F.col("_inside"), F.col("_in")).otherwise(F.col("_out"))
    return inside.select(*text.columns, "_inside", after.alias("_inside_after"))


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of CSV files given as lines: ``file_name``, ``record_seq``
    (1 for the header, counting non-blank records), ``text``, ``unended``.

    Blank lines outside quotes are skipped; a line inside a quoted field is
    joined to the record it continues, with a line break. Where a quoted field
    never ends, the record would hold the rest of its file: it is marked
    ``unended`` and its text is its first line alone.
    """
    text = lines.select("file_name", "line_no", decode_latin1(F.col("line")).alias("text"))
    starts = _with_starts(text).withColumn("_start", ~F.col("_inside"))
    ends = starts.groupBy("file_name").agg(
        F.max(F.when(F.col("_start"), F.col("line_no"))).alias("_last"), F.max_by("_inside_after", "line_no").alias("_open"))
    unended = ends.where("_open").select("file_name", "_last")
    kept = (starts.where(~(F.col("_start") & (F.col("text") == ""))).join(unended, "file_name", "left")
            .where(F.col("_last").isNull() | (F.col("line_no") <= F.col("_last")))
            .withColumn("_unended", F.coalesce(F.col("line_no") == F.col("_last"), F.lit(False))))
    seq = prefix_sum(kept, ["file_name"], "line_no", F.col("_start").cast("int"), "record_seq")
    grouped = seq.groupBy("file_name", "record_seq").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"), F.max("_unended").alias("unended"))
    return grouped.select("file_name", "record_seq",
                          F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"), "unended")


def csv_headers(lines: DataFrame) -> DataFrame:
    """Header fields of each file: its first line that is not blank."""
    first = lines.where(F.length("line") > 0).groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
    return first.select("file_name", csv_fields(decode_latin1(F.col("line"))).alias("header"))


def header_drift(headers: DataFrame, required: Sequence[str] = CSV_HEADERS) -> DataFrame:
    """Per file of ``headers`` (file_name, header): field count, extra names (header order), missing required
    names (listed order) and whether present required names keep that order."""
    req = F.array(*[F.lit(r) for r in required])
    h = F.col("header")
    present_in_order = F.filter(req, lambda r: F.array_contains(h, r))
    positions = F.transform(present_in_order, lambda r: F.array_position(h, r))
    return headers.select(
        "file_name",
        F.size(h).cast("bigint").alias("columns"),
        F.filter(h, lambda x: ~F.array_contains(req, x)).alias("extra_columns"),
        F.filter(req, lambda r: ~F.array_contains(h, r)).alias("missing_columns"),
        (positions == F.array_sort(positions)).alias("same_order"),
    )


def check_headers(headers: DataFrame, required: Sequence[str] = CSV_HEADERS) -> None:
    """Fail naming every file and required column that its header lacks.

    Collects at most one row per file (the headers), never data rows.
    """
    bad = (header_drift(headers, required).where(F.size("missing_columns") > 0)
           .select("file_name", "missing_columns").collect())
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing_columns)}" for r in bad)
        raise CsvFormatError(f"CSV header lacks required column(s): {detail}")


def check_ended(records: DataFrame) -> None:
    """Fail naming every file in which a quoted field never ends. Collects one row per such file."""
    bad = sorted(r.file_name for r in records.where("unended").select("file_name").collect())
    if bad:
        raise CsvFormatError(f"CSV file has a quoted field that never ends: {', '.join(bad)}")


def records_with_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file_name, header) per file, and the data records (file_name,
    record_no from 1, unended, fields, header) of stored ``records``."""
    headers = records.where(F.col("record_seq") == 1).select("file_name", csv_fields(F.col("text")).alias("header"))
    data = records.where(F.col("record_seq") > 1).select(
        "file_name", (F.col("record_seq") - 1).cast("bigint").alias("record_no"), "unended",
        csv_fields(F.col("text")).alias("fields"))
    return headers, data.join(headers, "file_name")


def named_fields() -> list[Column]:
    """The 24 fields of a record with its header, matched by name; null where the record is too short."""
    return [F.get("fields", F.array_position("header", F.lit(header)).cast("int") - 1).alias(name)
            for header, name in zip(CSV_HEADERS, SOURCE_COLUMNS)]


def text_records(lines: DataFrame) -> DataFrame:
    """Data records of CSV lines as text: ``file_name``, ``record_no`` (from
    1), then the 24 fields under their names, matched by header name.

    Records are put together once and stored. Fails naming the file when a
    required column is absent or a quoted field never ends, and naming file
    and record when a record's field count differs from its header's.
    """
    records = stored(csv_records(lines), "csv-records")
    headers, data = records_with_headers(records)
    check_headers(headers)
    check_ended(records)
    ragged = F.raise_error(F.concat(
        F.lit("CSV record has "), F.size("fields").cast("string"), F.lit(" fields, header has "),
        F.size("header").cast("string"), F.lit(": file "), F.col("file_name"),
        F.lit(", record "), F.col("record_no").cast("string")))
    checked = data.withColumn("fields", F.when(F.size("fields") == F.size("header"), F.col("fields")).otherwise(ragged))
    return checked.select("file_name", "record_no", *named_fields())


def typed_records(lines: DataFrame, *, date_format: str = DEFAULT_DATE_FORMAT,
                  tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Typed order lines from CSV lines: ``text_records`` staged like the extract."""
    return stage_extract(text_records(lines), order_col="record_no", keep=("file_name",),
                         date_format=date_format, tokens=tokens).select("file_name", "record_no", *SOURCE_COLUMNS)
