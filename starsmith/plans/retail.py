"""The retail sales star: five dimensions and the sales fact.

Table and column names follow the warehouse the loads feed: ``d_producto``,
``d_cliente``, ``d_ubic_geo``, ``d_detalle_orden``, ``d_tiempo`` and
``h_ventas``. Each ``*_table`` function takes a staged extract (see
``starsmith.sources.extract.stage_extract``) and returns the table's plan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsmith.functions.calendar import postal_legacy, postal_or_placeholder
from starsmith.operators.keys import FIRST_ORDER, first_wins
from starsmith.plans.star import (
    DateDimension,
    Dimension,
    Fact,
    build_date_dimension,
    build_dimension,
    build_fact,
    build_star,
)

PRODUCT = Dimension(
    table="d_producto",
    key="id_producto",
    natural=(("product_id", "producto_ID"),),
    attributes=(("product_name", "nombre"), ("category", "categoria"), ("sub_category", "subcategoria")),
)

CUSTOMER = Dimension(
    table="d_cliente",
    key="id_cliente",
    natural=(("customer_id", "cliente_ID"),),
    attributes=(("customer_name", "nombre"), ("segment", "segmento")),
)

GEOGRAPHY = Dimension(
    table="d_ubic_geo",
    key="id_ubicGeografica",
    natural=(
        ("region", "region"), ("country", "pais"), ("state", "estado"),
        ("city", "ciudad"), ("market", "mercado"), ("postal_code", "codigo_postal"),
    ),
    normalisers={"postal_code": postal_or_placeholder},
)

GEOGRAPHY_LEGACY_POSTAL = Dimension(
    table=GEOGRAPHY.table,
    key=GEOGRAPHY.key,
    natural=GEOGRAPHY.natural,
    normalisers={"postal_code": postal_legacy},
)

ORDER_DETAIL = Dimension(
    table="d_detalle_orden",
    key="id_detalle_orden",
    natural=(("ship_mode", "modo_envio"), ("order_priority", "prioridad")),
)

CALENDAR = DateDimension(
    table="d_tiempo",
    key="id_tiempo",
    roles=(("order_date", "id_fecha_orden"), ("ship_date", "id_fecha_envio")),
)

SALES = Fact(
    table="h_ventas",
    # Customers before products: an order's lines stay together for longer, so moved rows compress better.
    dimensions=(CUSTOMER, PRODUCT, GEOGRAPHY, ORDER_DETAIL),
    dates=CALENDAR,
    key_order=(
        "id_fecha_orden", "id_fecha_envio", "id_producto", "id_cliente",
        "id_detalle_orden", "id_ubicGeografica",
    ),
    passthrough=(("order_id", "orden_ID"),),
    measures=(
        ("sales", "monto_ventas"), ("quantity", "cantidad"), ("discount", "descuento"),
        ("profit", "ganancia"), ("shipping_cost", "costo_envio"),
    ),
)

# The same fact with postal codes in legacy form, on both sides of the lookup.
SALES_LEGACY_POSTAL = replace(
    SALES, dimensions=tuple(GEOGRAPHY_LEGACY_POSTAL if d is GEOGRAPHY else d for d in SALES.dimensions))

DIMENSIONS: dict[str, Dimension] = {d.table: d for d in SALES.dimensions}
TABLES: tuple[str, ...] = ("d_producto", "d_cliente", "d_ubic_geo", "d_detalle_orden", "d_tiempo", "h_ventas")


def product_table(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, PRODUCT)


def customer_table(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, CUSTOMER)


def geography_table(staged: DataFrame, legacy_postal: bool = False) -> DataFrame:
    return build_dimension(staged, GEOGRAPHY_LEGACY_POSTAL if legacy_postal else GEOGRAPHY)


def order_detail_table(staged: DataFrame) -> DataFrame:
    return build_dimension(staged, ORDER_DETAIL)


def date_table(staged: DataFrame) -> DataFrame:
    return build_date_dimension(staged, CALENDAR)


def sales_fact(staged: DataFrame, dims: dict[str, DataFrame] | None = None,
               dates: DataFrame | None = None) -> DataFrame:
    """The sales fact over ``staged``; dimensions are built from the same
    input unless stored ones are given."""
    if dims is None:
        dims = {d.table: build_dimension(staged, d) for d in SALES.dimensions}
    if dates is None:
        dates = date_table(staged)
    return build_fact(staged, SALES, dims, dates)


def sales_star(staged: DataFrame) -> dict[str, DataFrame]:
    """All six tables as plans over one staged input, keyed by table name."""
    return build_star(staged, SALES)


def star_view(fact: DataFrame, dims: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """Every fact row joined back to its dimensions, dates in both roles.

    Works on built plans and on stored tables alike. A null key gives null
    attributes; the fact row is kept.
    """
    od = dates.select(F.col("id_tiempo").alias("id_fecha_orden"), F.col("fecha_completa").alias("order_date"))
    sd = dates.select(F.col("id_tiempo").alias("id_fecha_envio"), F.col("fecha_completa").alias("ship_date"))
    prod = dims["d_producto"].select(
        "id_producto", "producto_ID", F.col("nombre").alias("producto_nombre"), "categoria", "subcategoria")
    cust = dims["d_cliente"].select("id_cliente", "cliente_ID", F.col("nombre").alias("cliente_nombre"), "segmento")
    geo = dims["d_ubic_geo"].select(
        "id_ubicGeografica", "region", "pais", "estado", "ciudad", "mercado", "codigo_postal")
    det = dims["d_detalle_orden"].select("id_detalle_orden", "modo_envio", "prioridad")
    out = fact
    # The large dimensions come first, while rows are still narrow.
    for table, key in ((cust, "id_cliente"), (prod, "id_producto"), (geo, "id_ubicGeografica"),
                       (det, "id_detalle_orden"), (od, "id_fecha_orden"), (sd, "id_fecha_envio")):
        out = out.join(table, key, "left")
    return out.select(*STAR_VIEW_COLUMNS)


STAR_VIEW_COLUMNS: tuple[str, ...] = (
    "order_date", "ship_date", "producto_ID", "producto_nombre", "categoria", "subcategoria",
    "cliente_ID", "cliente_nombre", "segmento", "region", "pais", "estado", "ciudad", "mercado",
    "codigo_postal", "modo_envio", "prioridad", "orden_ID", "monto_ventas", "cantidad",
    "descuento", "ganancia", "costo_envio",
)


def reporting_lines(staged: DataFrame, extra: tuple[str, ...] = (), *,
                    products: bool = True, customers: bool = True) -> DataFrame:
    """The star view's rows computed straight from the staged extract.

    Joining the fact back to its dimensions returns, for each line, its own
    dates, its own location and ship/priority values (postal code filled
    with 'N/A'), and the first-seen attributes of its product and customer.
    Only those two first-wins tables need building, so reports skip the
    surrogate keys and ten joins: two aggregates and two lookups remain.
    ``extra`` staged columns (such as row_ord) are kept at the end. A report
    that reads no product or no customer attributes passes False for them: that
    lookup isn't planned, and its columns are absent.
    """
    prod = first_wins(
        staged, [F.col("product_id").alias("_pid")],
        [F.col("product_name").alias("producto_nombre"), F.col("category").alias("categoria"),
         F.col("sub_category").alias("subcategoria")],
    ).drop(FIRST_ORDER)
    cust = first_wins(
        staged, [F.col("customer_id").alias("_cid")],
        [F.col("customer_name").alias("cliente_nombre"), F.col("segment").alias("segmento")],
    ).drop(FIRST_ORDER)
    lines = staged.select(
        "order_date", "ship_date", F.col("product_id").alias("producto_ID"),
        F.col("customer_id").alias("cliente_ID"),
        F.col("region").alias("_region"), F.col("country").alias("pais"), F.col("state").alias("estado"),
        F.col("city").alias("ciudad"), F.col("market").alias("mercado"),
        postal_or_placeholder(F.col("postal_code")).alias("codigo_postal"),
        F.col("ship_mode").alias("modo_envio"), F.col("order_priority").alias("prioridad"),
        F.col("order_id").alias("orden_ID"), F.col("sales").alias("monto_ventas"),
        F.col("quantity").alias("cantidad"), F.col("discount").alias("descuento"),
        F.col("profit").alias("ganancia"), F.col("shipping_cost").alias("costo_envio"),
        *extra,
    )
    out = lines
    if products:
        out = out.join(prod, lines.producto_ID.eqNullSafe(prod._pid), "left")
    if customers:
        out = out.join(cust, lines.cliente_ID.eqNullSafe(cust._cid), "left")
    out = out.withColumnRenamed("_region", "region")
    return out.select(*[c for c in STAR_VIEW_COLUMNS if c in out.columns], *extra)
