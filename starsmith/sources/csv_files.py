"""Reading Latin-1 CSV extract files with Spark's CSV reader, in file order.

Columns are read as text by header name (an explicit schema would bind by
position), so reordered or extra columns do not matter; a missing required
column fails up front. Malformed records fail the read (``FAILFAST``).

Spark gives rows no file position, and first-wins dimensions need one. The
position is recovered on the scan itself: each split of a file is a
contiguous byte range (``_metadata.file_path``, ``file_block_start``), and
``monotonically_increasing_id`` counts rows within a split in read order. The
splits are ranked by path then offset (one small row per split), and
``row_ord = split rank << 33 | row index within the split``. The result must
be staged once (written) so every table sees the same numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.functions.missing import MISSING_TOKENS
from starsmith.functions.parsing import DEFAULT_DATE_FORMAT
from starsmith.sources.extract import CSV_HEADERS, SOURCE_COLUMNS, require_columns, stage_extract

_ROW_BITS = 33
# The source system's line number is not used by the star; files may omit it.
OPTIONAL_HEADERS = ("Row ID",)


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], *, multiline: bool = False,
                  encoding: str = "ISO-8859-1") -> DataFrame:
    """All columns as text, named by the header, plus ``row_ord`` in file
    order (files by path, then rows). Quoted fields may hold commas and
    doubled quotes; with ``multiline`` also line breaks (each file is then
    read as one split)."""
    reader = (spark.read.option("header", True).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
              # Without all columns the reader cannot tell a short record from a whole one.
              .option("columnPruning", False)
              .option("multiLine", multiline).option("inferSchema", False))
    raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    scanned = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"))
    splits = scanned.select("_file", "_block").distinct()
    # One row per file split: this window never holds data rows.
    ranked = splits.withColumn("_split", F.row_number().over(Window.orderBy("_file", "_block")))
    row_in_split = F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = scanned.join(ranked, ["_file", "_block"])
    return joined.select(
        *raw.columns,
        (F.shiftleft(F.col("_split").cast("bigint"), _ROW_BITS) + row_in_split).alias("row_ord"))


def read_csv_extract(spark: SparkSession, paths: str | Sequence[str], *, multiline: bool = False,
                     date_format: str = DEFAULT_DATE_FORMAT,
                     tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Typed order lines from CSV extract files, staged like ``order_lines``.

    Fails naming any required header that is absent (``Row ID`` may be
    missing and is then null); text that does not
    parse as a date or number fails the job when the rows are computed.
    """
    text = read_csv_text(spark, paths, multiline=multiline)
    require_columns(text, [h for h in CSV_HEADERS if h not in OPTIONAL_HEADERS], what="CSV extract")
    renamed = text.select("row_ord", *[
        (F.col(f"`{h}`") if h in text.columns else F.lit(None).cast("string")).alias(c)
        for h, c in zip(CSV_HEADERS, SOURCE_COLUMNS)])
    return stage_extract(renamed, date_format=date_format, tokens=tokens)
