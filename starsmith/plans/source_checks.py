"""Jobs that profile the raw extract and the raw CSV files, and the star
refresh straight from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.quality import attribute_conflicts, duplicate_groups, missing_profile
from starsmith.plans.loads import AUDIT_SCHEMA, ORDER_LINES, load_star, staged_order_lines
from starsmith.plans.retail import SALES, TABLES, sales_fact
from starsmith.sources.csv_lines import csv_headers, header_drift, typed_records
from starsmith.sources.extract import SOURCE_COLUMNS
from starsmith.sources.tables import read_source
from starsmith.sources.warehouse import work_warehouse

CSV_LINES = "extract_csv_lines"


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How missing values are written in each source column."""
    return missing_profile(read_source(spark, source_dir, ORDER_LINES), SOURCE_COLUMNS)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of extract lines repeated exactly on all 24 source fields."""
    return duplicate_groups(read_source(spark, source_dir, ORDER_LINES), SOURCE_COLUMNS)


def product_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids whose lines disagree on name, category or sub-category."""
    return attribute_conflicts(
        staged_order_lines(spark, source_dir), "product_id", ["product_name", "category", "sub_category"],
        first=[("product_name", "first_name")])


def customer_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids whose lines disagree on name or segment."""
    return attribute_conflicts(
        staged_order_lines(spark, source_dir), "customer_id", ["customer_name", "segment"],
        first=[("customer_name", "first_name"), ("segment", "first_segment")])


def unresolved_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null foreign keys per key column of the sales fact."""
    fact = sales_fact(staged_order_lines(spark, source_dir))
    counts = fact.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(k).isNull()).alias(k) for k in SALES.key_order])
    cells = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_keys"),
                               F.col("_rows").alias("rows")) for k in SALES.key_order])
    return counts.select(F.inline(cells))


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each CSV file's header against the required column names."""
    return header_drift(csv_headers(read_source(spark, source_dir, CSV_LINES)))


def ingest_csv_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines parsed from the raw CSV lines."""
    return typed_records(read_source(spark, source_dir, CSV_LINES))


def csv_row_order(records: DataFrame) -> DataFrame:
    """Add ``row_ord``: file order (file name by code point, then record)
    packed into one long, ``file rank << 32 | record_no``.

    The rank is taken over the distinct file names, one row per file.
    """
    files = records.select("file_name").distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy("file_name")))
    return records.join(ranked, "file_name").withColumn(
        "row_ord", F.shiftleft(F.col("_file_rank").cast("bigint"), 32) + F.col("record_no")).drop("_file_rank")


def warehouse_refresh_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the six star tables from raw CSV files; returns the audit."""
    staged = csv_row_order(typed_records(read_source(spark, source_dir, CSV_LINES)))
    wh = work_warehouse(spark, source_dir, "warehouse_from_csv")
    return spark.createDataFrame(load_star(spark, staged, wh, TABLES), AUDIT_SCHEMA)
