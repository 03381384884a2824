"""The individual steps of a star load, each runnable on its own.

When a load gives surprising keys, it helps to look at one step at a time:
how the extract's text is read and typed, which first row a product gets its
attributes from, which key each line looks up, how the date dimension is
derived. Every job here reads ``order_lines`` from ``source_dir`` and runs
one step with the same library code the full load uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.calendar import date_parts, month_name, postal_or_placeholder
from starsmith.functions.missing import null_if_missing
from starsmith.functions.parsing import parse_date as strict_date
from starsmith.operators.keys import FIRST_ORDER, first_wins
from starsmith.operators.lookups import lookup_key
from starsmith.plans.loads import AUDIT_SCHEMA, ORDER_LINES, load_star, staged_order_lines, warehouse_for
from starsmith.plans.retail import (
    CALENDAR,
    CUSTOMER,
    GEOGRAPHY,
    ORDER_DETAIL,
    PRODUCT,
    TABLES,
    date_table,
    geography_table,
    product_table,
)
from starsmith.plans.star import build_dimension, observed_dates
from starsmith.sources.csv_lines import text_records
from starsmith.sources.extract import CSV_HEADERS, SOURCE_COLUMNS
from starsmith.sources.tables import read_source
from starsmith.sources.warehouse import work_warehouse


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_order_lines(spark, source_dir)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, ORDER_LINES)


# ---------------------------------------------------------------- sources and sinks

def scan_csv_latin1(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CSV files' records as text, columns found by header name, in file
    order: file, record number and the 24 fields, untyped."""
    records = text_records(read_source(spark, source_dir, "extract_csv_lines"))
    return records.withColumnsRenamed(dict(zip(SOURCE_COLUMNS, CSV_HEADERS)))


def scan_typed_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract typed: tokens to null, dates and numbers parsed."""
    return _staged(spark, source_dir)


def scan_warehouse_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key columns of the stored product dimension, read back after a load."""
    wh = warehouse_for(spark, source_dir)
    load_star(spark, _staged(spark, source_dir), wh, (PRODUCT.table,), stage_once=False)
    return wh.table(PRODUCT.table).select(PRODUCT.key, "producto_ID")


def sink_truncate_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after two consecutive replacing loads: the second
    load replaces the first, so the stored rows equal one load's rows."""
    wh = warehouse_for(spark, source_dir)
    for _ in range(2):
        wh.replace({PRODUCT.table: product_table(_staged(spark, source_dir))})
    return wh.table(PRODUCT.table)


# ---------------------------------------------------------------- projections and filters

def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product columns of every staged line, in dimension order."""
    return _staged(spark, source_dir).select("row_ord", "product_id", "product_name", "category", "sub_category")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same columns under the warehouse's names."""
    return project_columns(spark, source_dir).withColumnsRenamed(
        {"product_id": "producto_ID", "product_name": "nombre", "category": "categoria",
         "sub_category": "subcategoria"})


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with their order-date key, the joined date column dropped again."""
    lines = _staged(spark, source_dir).select("row_ord", "order_id", "order_date")
    dates = date_table(_staged(spark, source_dir)).select(
        F.col("fecha_completa").alias("_d"), F.col("id_tiempo").alias("id_fecha_orden"))
    return lines.join(dates, lines.order_date == dates._d, "left").drop("_d", "order_date")


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived columns of the load: postal code as text with 'N/A' for missing,
    order date without time, and its year."""
    s = _staged(spark, source_dir)
    return s.select("row_ord", postal_or_placeholder(F.col("postal_code")).alias("codigo_postal"),
                    F.col("order_date").cast("date").alias("fecha"), F.year("order_date").cast("bigint").alias("anio"))


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship dates of every line, one row per date, nulls removed."""
    return union_all_dates(spark, source_dir).where(F.col("fecha").isNotNull())


# ---------------------------------------------------------------- lookups

def lookup_single_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's product and customer keys (null ids match the null member)."""
    s = _staged(spark, source_dir)
    rows = lookup_key(lookup_key(s, product_table(s), PRODUCT),
                      build_dimension(s, CUSTOMER), CUSTOMER)
    return rows.select("row_ord", PRODUCT.key, CUSTOMER.key)


def lookup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's location key (six columns) and ship/priority key (two)."""
    s = _staged(spark, source_dir)
    rows = lookup_key(lookup_key(s, geography_table(s), GEOGRAPHY), build_dimension(s, ORDER_DETAIL), ORDER_DETAIL)
    return rows.select("row_ord", GEOGRAPHY.key, ORDER_DETAIL.key)


def lookup_role_playing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's date keys in both roles, order date and ship date."""
    s = _staged(spark, source_dir)
    dates = date_table(s)
    out = s.select("row_ord", "order_date", "ship_date")
    for src, key in CALENDAR.roles:
        role = dates.select(F.col(CALENDAR.date).alias(f"_{key}"), F.col(CALENDAR.key).alias(key))
        out = out.join(role, out[src] == role[f"_{key}"], "left").drop(f"_{key}")
    return out.select("row_ord", *[k for _, k in CALENDAR.roles])


# ---------------------------------------------------------------- aggregations and keys

def dedup_first_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product id with its first line's attributes and position."""
    s = _staged(spark, source_dir)
    members = first_wins(s, [F.col("product_id").alias("producto_ID")],
                         [F.col("product_name").alias("nombre"), F.col("category").alias("categoria"),
                          F.col("sub_category").alias("subcategoria")])
    return members.withColumnRenamed(FIRST_ORDER, "first_row_ord")


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct locations with the position of their first line."""
    s = _staged(spark, source_dir)
    members = first_wins(s, GEOGRAPHY.natural_expr(s))
    return members.withColumnRenamed(FIRST_ORDER, "first_row_ord")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null dates over order and ship dates."""
    return observed_dates(_staged(spark, source_dir), CALENDAR)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and stored per table for a full load into a fresh warehouse version."""
    wh = work_warehouse(spark, source_dir, "audited_load")
    return spark.createDataFrame(load_star(spark, _staged(spark, source_dir), wh, TABLES), AUDIT_SCHEMA)


def surrogate_key_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids keyed 1..N by first appearance (no attributes)."""
    return product_table(_staged(spark, source_dir)).select(PRODUCT.key, "producto_ID")


def surrogate_key_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed dates keyed 1..N in date order."""
    return date_table(_staged(spark, source_dir)).select(CALENDAR.key, CALENDAR.date)


def sort_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed dates in ascending order, with their position."""
    return surrogate_key_sorted(spark, source_dir).select(
        F.col(CALENDAR.key).alias("position"), CALENDAR.date).orderBy("position")


def union_all_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates and ship dates stacked, one row per line and role."""
    s = _staged(spark, source_dir)
    roles = F.array(*[F.struct(F.lit(src).alias("role"), F.col(src).alias("fecha")) for src, _ in CALENDAR.roles])
    return s.select("row_ord", F.inline(roles))


# ---------------------------------------------------------------- scalar functions

def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and ship dates parsed from their M/d/yyyy text."""
    return _staged(spark, source_dir).select("row_ord", "order_date", "ship_date")


def truncate_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates read as timestamps and cut back to the calendar date. Text
    that is no date fails the job."""
    raw = _raw(spark, source_dir)
    ts = strict_date(null_if_missing(F.col("order_date")), "order_date").cast("timestamp")
    return raw.select("row_ord", ts.alias("order_ts"), ts.cast("date").alias("order_date"))


def date_parts_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day of each line's order date."""
    s = _staged(spark, source_dir)
    parts = date_parts(F.col("order_date"))
    return s.select("row_ord", parts["year"].alias("anio"), parts["month"].alias("mes"), parts["day"].alias("dia"))


def month_name_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """English month name of each line's order date."""
    return _staged(spark, source_dir).select("row_ord", month_name(F.col("order_date")).alias("mes_nombre"))


def cast_to_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes as text, leading zeros kept; missing stays null."""
    return _staged(spark, source_dir).select("row_ord", F.col("postal_code").cast("string").alias("codigo_postal"))


def fill_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal codes with a missing code shown as 'N/A'."""
    return _staged(spark, source_dir).select("row_ord", postal_or_placeholder(F.col("postal_code")).alias("codigo_postal"))
