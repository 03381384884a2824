"""Loading the retail star: staging, per-table loads, full refresh and checks.

Every job here takes ``(spark, source_dir)``: the folder holding the source
tables as Parquet. Written tables go to a catalog database, one per source folder,
whose files lie under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsmith.functions.calendar import postal_or_placeholder
from starsmith.functions.parsing import DEFAULT_DATE_FORMAT
from starsmith.operators import ordered
from starsmith.plans.retail import (
    CALENDAR,
    GEOGRAPHY_LEGACY_POSTAL,
    SALES,
    SALES_LEGACY_POSTAL,
    TABLES,
    reporting_lines,
    sales_star,
    star_view,
)
from starsmith.plans.star import Fact, build_date_dimension, build_dimension, build_fact
from starsmith.sources.extract import stage_extract
from starsmith.sources.tables import read_source, work_root
from starsmith.sources.warehouse import Warehouse, work_warehouse

ORDER_LINES = "order_lines"
AUDIT_SCHEMA = "table_name string, rows_in bigint, rows_out bigint"


def staged_order_lines(spark: SparkSession, source_dir: str,
                       date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """``order_lines`` typed once: tokens to null, dates and numbers parsed."""
    return stage_extract(read_source(spark, source_dir, ORDER_LINES), date_format=date_format)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    return work_warehouse(spark, source_dir, "warehouse")


def _dimension_plans(snap: DataFrame, fact: Fact) -> dict[str, DataFrame]:
    plans = {dim.table: build_dimension(snap, dim) for dim in fact.dimensions}
    plans[CALENDAR.table] = build_date_dimension(snap, CALENDAR)
    return plans


def load_star(spark: SparkSession, staged: DataFrame, warehouse: Warehouse,
              tables: Sequence[str] = TABLES, *, stage_once: bool = True,
              legacy_postal: bool = False) -> list[tuple[str, int, int]]:
    """Build the requested star tables, store them anew and publish them once
    all are written. Returns ``(table, rows_in, rows_out)`` per requested table.

    With ``stage_once`` the staged extract is written first and every table
    is built from that snapshot, so the source is parsed once per run. The
    dimensions are written concurrently. The fact is then built against them, so
    asking for the fact publishes its dimensions, too. Row counts are read back
    from storage; the fact must hold exactly one row per source row, or nothing
    is published. With ``legacy_postal`` the location dimension and the fact's
    lookup both use the legacy postal-code form.
    """
    if stage_once:
        # Count the source rows while the snapshot is written: no extra pass.
        seen = Observation("staged_rows")
        snap = ordered.stored(staged.observe(seen, F.count(F.lit(1)).alias("n")), "staged-lines", compression="zstd")
        rows_in = seen.get["n"]
    else:
        snap = staged
        rows_in = snap.count()
    fact_spec = SALES_LEGACY_POSTAL if legacy_postal else SALES
    plans = _dimension_plans(snap, fact_spec)
    dims_needed = [t for t in plans if t in tables or SALES.table in tables]
    with ThreadPoolExecutor(max_workers=max(1, len(dims_needed))) as pool:
        futures = {t: pool.submit(warehouse.write, t, plans[t]) for t in dims_needed}
        paths = {t: f.result() for t, f in futures.items()}
    if SALES.table in tables:
        built = {t: warehouse.read(p) for t, p in paths.items()}
        paths[SALES.table] = warehouse.write(SALES.table, build_fact(snap, fact_spec, built, built[CALENDAR.table]))
    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        counted = {t: pool.submit(warehouse.read(p).count) for t, p in paths.items()}
        rows = {t: f.result() for t, f in counted.items()}
    if SALES.table in rows and rows[SALES.table] != rows_in:
        raise AssertionError(
            f"{SALES.table} holds {rows[SALES.table]} rows for {rows_in} source rows; not published")
    warehouse.publish(paths)
    return [(t, rows_in, rows[t]) for t in tables]


def _publish_one(spark: SparkSession, source_dir: str, table: str, **kw) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    load_star(spark, staged_order_lines(spark, source_dir, kw.pop("date_format", DEFAULT_DATE_FORMAT)),
              wh, (table,), **kw)
    return wh.table(table)


def date_dimension_from(spark: SparkSession, raw: DataFrame, warehouse: Warehouse,
                        date_format: str) -> DataFrame:
    """Replace ``d_tiempo`` from a raw extract whose dates use ``date_format``.

    Text that does not parse under the format fails the job before anything
    is published.
    """
    staged = stage_extract(raw, date_format=date_format)
    load_star(spark, staged, warehouse, (CALENDAR.table,), stage_once=False)
    return warehouse.table(CALENDAR.table)


def fact_against_stored(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The sales fact looked up against the dimensions stored in
    ``warehouse``: a member missing there gives a null key, the row stays.
    Only key and natural-key columns of the stored tables are read."""
    dims = {}
    for d in SALES.dimensions:
        dims[d.table] = warehouse.table(d.table).select(d.key, *(n for _, n in d.natural))
    dates = warehouse.table(CALENDAR.table).select(CALENDAR.key, CALENDAR.date)
    return build_fact(staged, SALES, dims, dates)


def staged_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed extract, one row per ``order_lines`` row, keyed by row_ord."""
    return staged_order_lines(spark, source_dir)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``d_producto``: first-wins product attributes, keys by first appearance."""
    return _publish_one(spark, source_dir, "d_producto", stage_once=False)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``d_cliente``: first-wins customer name and segment."""
    return _publish_one(spark, source_dir, "d_cliente", stage_once=False)


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``d_ubic_geo``: distinct locations, missing postal code as 'N/A'."""
    return _publish_one(spark, source_dir, "d_ubic_geo", stage_once=False)


def dim_geography_legacy_postal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension with postal codes printed as a numeric reader would."""
    return build_dimension(staged_order_lines(spark, source_dir), GEOGRAPHY_LEGACY_POSTAL)


def dim_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``d_detalle_orden``: observed ship-mode and priority pairs."""
    return _publish_one(spark, source_dir, "d_detalle_orden", stage_once=False)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``d_tiempo``: observed order and ship dates, keys in date order."""
    return _publish_one(spark, source_dir, "d_tiempo", stage_once=False)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``h_ventas``, built against dimensions stored in the same run."""
    return _publish_one(spark, source_dir, "h_ventas")


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the six tables from ``order_lines``; returns the audit."""
    wh = warehouse_for(spark, source_dir)
    audit = load_star(spark, staged_order_lines(spark, source_dir), wh, TABLES)
    return spark.createDataFrame(audit, AUDIT_SCHEMA)


def sales_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per fact row with first-seen dimension attributes."""
    return reporting_lines(staged_order_lines(spark, source_dir))


def export_months(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` (with ``anio`` and ``mes``) under ``path``, one folder per
    month; return what is stored for these months.

    Only the months in ``fact`` are replaced, once all are written; the others
    stay. Rows without a month go to the null folder.
    """
    # Large months are split over several tasks and small ones share a task, so files have a fair size.
    spread = fact.hint("rebalance", "anio", "mes")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("anio", "mes").parquet(path)
    months = fact.select(F.col("anio").alias("_year"), F.col("mes").alias("_month")).distinct()
    exported = fact.sparkSession.read.schema(fact.schema).parquet(path)
    return exported.join(months, F.col("anio").eqNullSafe(F.col("_year")) & F.col("mes").eqNullSafe(F.col("_month")), "left_semi")


def export_fact_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the fact into year and month folders of its order date, replacing
    the months it holds; return the rows stored per folder, read back."""
    star = sales_star(ordered.stored(staged_order_lines(spark, source_dir), "export-lines"))
    dates = star["d_tiempo"].select(
        F.col("id_tiempo").alias("id_fecha_orden"), F.col("anio"), F.col("mes"))
    fact = ordered.stored(star["h_ventas"].join(dates, "id_fecha_orden", "left"), "dated-fact")
    written = export_months(fact, f"{work_root(spark, source_dir, 'exports')}/h_ventas_by_order_month")
    return written.groupBy(F.col("anio").cast("bigint").alias("anio"),
                           F.col("mes").cast("bigint").alias("mes")).agg(F.count(F.lit(1)).alias("rows"))


def star_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then audit the stored tables (all counts 0 when sound)."""
    staged = ordered.stored(staged_order_lines(spark, source_dir), "audited-lines", compression="zstd")
    wh = work_warehouse(spark, source_dir, "audited")
    load_star(spark, staged, wh, TABLES, stage_once=False)
    return integrity_checks(staged, {t: wh.table(t) for t in TABLES})


def integrity_checks(staged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of a star against its staged source.

    Every count is computed as a Spark aggregate; the results are stacked into
    one small table without collecting any data.
    """
    checks: list[DataFrame] = []
    fact = tables[SALES.table]

    def one(name: str, value) -> DataFrame:
        return value.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))

    both = staged.select(F.lit(1).alias("_s")).unionByName(fact.select(F.lit(-1).alias("_s")))
    checks.append(one("fact_rows", both.agg(F.abs(F.sum("_s")).alias("v"))))

    naturals = {d.table: [o for _, o in d.natural] for d in SALES.dimensions}
    naturals[CALENDAR.table] = [CALENDAR.date]
    keys = {d.table: d.key for d in SALES.dimensions}
    keys[CALENDAR.table] = CALENDAR.key
    for t in [*naturals]:
        dim, key = tables[t], keys[t]
        k = F.col(key)
        rows = dim.agg(F.count(F.lit(1)).alias("n")).scalar()
        sound = F.coalesce(k.between(F.lit(1), rows) & (F.col("n") == 1), F.lit(False))
        dense = (dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.coalesce(F.sum(F.when(~sound, F.col("n"))), F.lit(0)).alias("v")))
        checks.append(one(f"dense_keys:{t}", dense))
        extra = (dim.groupBy(*naturals[t]).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")))
        checks.append(one(f"natural_key:{t}", extra))

    fk_targets = {d.key: (d.table, d.key) for d in SALES.dimensions}
    for _, role in CALENDAR.roles:
        fk_targets[role] = (CALENDAR.table, CALENDAR.key)
    for col in SALES.key_order:
        t, key = fk_targets[col]
        known = tables[t].select(F.col(key).alias("_k"))
        # Count each key first: the join then sees distinct keys, not fact rows.
        vals = fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        missing = vals.join(known, "_k", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        checks.append(one(f"foreign_key:{col}", missing))

    view = star_view(fact, tables, tables[CALENDAR.table])
    compared = ["order_id", "product_id", "customer_id", "region", "country", "state", "city", "market",
                "postal_code", "ship_mode", "order_priority", "order_date", "ship_date",
                "sales", "quantity", "discount", "profit", "shipping_cost"]
    source_side = staged.select(*[
        (postal_or_placeholder(F.col(c)) if c == "postal_code" else F.col(c)).alias(c) for c in compared])
    star_side = view.select(
        F.col("orden_ID").alias("order_id"), F.col("producto_ID").alias("product_id"),
        F.col("cliente_ID").alias("customer_id"), "region", F.col("pais").alias("country"),
        F.col("estado").alias("state"), F.col("ciudad").alias("city"), F.col("mercado").alias("market"),
        F.col("codigo_postal").alias("postal_code"), F.col("modo_envio").alias("ship_mode"),
        F.col("prioridad").alias("order_priority"), "order_date", "ship_date",
        F.col("monto_ventas").alias("sales"), F.col("cantidad").alias("quantity"),
        F.col("descuento").alias("discount"), F.col("ganancia").alias("profit"),
        F.col("costo_envio").alias("shipping_cost"))
    # Multiset difference both ways as one aggregate: count each distinct
    # row on both sides and add up the differences. Only 128 bits of a row move;
    # hashes skip nulls, so they also take in which values are null.
    nulls = [F.col(c).isNull() for c in compared]
    digest = [F.xxhash64(F.lit(seed), *compared, *nulls).alias(f"_h{seed}") for seed in range(2)]
    tagged = (source_side.select(*digest, F.lit(1).alias("_side"))
              .unionByName(star_side.select(*digest, F.lit(-1).alias("_side"))))
    diff = (tagged.groupBy("_h0", "_h1").agg(F.sum("_side").alias("d"))
            .agg(F.coalesce(F.sum(F.abs("d")), F.lit(0)).alias("v")))
    checks.append(one("round_trip", diff))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
