"""Loading CSV files as they land: each file once, damaged parts set aside.

One bad record or file must not hold up the rest of a delivery. What can be
read is typed and stored; the rest goes to a quarantine table that says where
it is and what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.operators.quality import field_problems, problem_codes
from starsmith.sources.csv_lines import csv_records, header_drift, named_fields, records_with_headers
from starsmith.sources.extract import SOURCE_COLUMNS, stage_extract
from starsmith.sources.tables import read_source
from starsmith.sources.warehouse import Warehouse, work_warehouse

LANDED_LINES = "landed_csv_lines"
LOADED, SET_ASIDE, FILES = "landed_lines", "landed_set_aside", "landed_files"


def sorted_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed order lines of CSV ``lines`` (file_name, record_no, 24 fields),
    and what is set aside: file_name, record_no (null: the whole file), reasons.

    Reasons are ``missing_column`` for a file whose header lacks a required
    name, and for records ``unended_quote``, ``field_count`` or the codes of
    failed field checks.
    """
    headers, data = records_with_headers(stored(csv_records(lines), "landed-records"))
    lacking = header_drift(headers).where(F.size("missing_columns") > 0).select("file_name")
    shape = F.when(F.col("unended"), F.array(F.lit("unended_quote"))).when(
        F.size("fields") != F.size("header"), F.array(F.lit("field_count")))
    named = data.join(lacking, "file_name", "left_anti").select("file_name", "record_no", shape.alias("_shape"), *named_fields())
    checked = stored(named.withColumn("reasons", F.coalesce("_shape", problem_codes(field_problems()))), "checked-records")
    typed = stage_extract(checked.where(F.size("reasons") == 0), order_col="record_no", keep=("file_name",), strict=False)
    files = lacking.select("file_name", F.lit(None).cast("bigint").alias("record_no"),
                           F.array(F.lit("missing_column")).alias("reasons"))
    return (typed.select("file_name", "record_no", *SOURCE_COLUMNS),
            files.unionByName(checked.where(F.size("reasons") > 0).select("file_name", "record_no", "reasons")))


def load_landed(lines: DataFrame, wh: Warehouse) -> None:
    """Load the files of ``lines`` that ``wh`` has not seen: their rows and what is
    set aside, then the files' names, which mark them as loaded.

    The files that arrived together are one load, named after them. It can be
    repeated, also while it runs; loads that share only some files must not overlap.
    """
    if wh.has(FILES):
        lines = lines.join(wh.table(FILES), "file_name", "left_anti")
    files = lines.select("file_name").distinct()
    n, names = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
    if n:
        load = f"files-{n}-{int(names) % 2**64:x}"
        files = stored(files, "landed-files")
        typed, aside = sorted_records(lines)
        for table, rows in ((LOADED, typed), (SET_ASIDE, aside), (FILES, files)):
            wh.add(table, rows, load)


def csv_landing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order lines loaded so far from the landed CSV files, after loading the new ones."""
    wh = work_warehouse(spark, source_dir, "landing")
    load_landed(read_source(spark, source_dir, LANDED_LINES), wh)
    return wh.table(LOADED)
