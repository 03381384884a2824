"""Reports over the star's wide rows (``sales_star_view``).

Every function takes the wide rows (columns of ``STAR_VIEW_COLUMNS``) and
returns a plan. Sums skip nulls and are null when nothing is summed; a null
grouping value forms its own group, as ``groupBy`` does.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored, stored_in_order, with_rank
from starsmith.operators.ranking import global_position, range_splits


def _rows() -> Column:
    return F.count(F.lit(1))


def _year(c: str = "order_date") -> Column:
    return F.year(c).cast("bigint")


def _month(c: str = "order_date") -> Column:
    return F.month(c).cast("bigint")


def monthly_sales_by_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy(_year().alias("anio"), _month().alias("mes"), "categoria").agg(
        _rows().alias("lines"), F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"),
        F.sum("cantidad").alias("quantity"))


def sales_by_market_year(lines: DataFrame) -> DataFrame:
    return lines.groupBy("mercado", _year().alias("anio")).agg(
        F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"),
        F.count_distinct("orden_ID").alias("orders"), F.count_distinct("cliente_ID").alias("customers"))


def order_totals(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("orden_ID").isNotNull()).groupBy("orden_ID").agg(
        _rows().alias("lines"), F.sum("cantidad").alias("quantity"), F.sum("monto_ventas").alias("sales"),
        F.sum("ganancia").alias("profit"), F.min("order_date").alias("order_date"))


def customer_lifetime_summary(lines: DataFrame) -> DataFrame:
    return lines.groupBy("cliente_ID").agg(
        F.count_distinct("orden_ID").alias("orders"), _rows().alias("lines"),
        F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def top_products_by_profit(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most profitable products per category (a top-k report).

    Ranking runs per category over per-product totals; Spark applies the rank
    limit inside each task before the window shuffle completes.
    """
    per_product = (lines.groupBy("categoria", "producto_ID").agg(F.sum("ganancia").alias("profit"))
                   .where(F.col("profit").isNotNull()))
    w = Window.partitionBy("categoria").orderBy(F.col("profit").desc(), F.col("producto_ID").asc_nulls_last())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("categoria", "rank", "producto_ID", "profit")


def ship_delay_stats(lines: DataFrame) -> DataFrame:
    days = F.datediff("ship_date", "order_date")
    shipped = lines.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    return shipped.groupBy("modo_envio").agg(
        _rows().alias("lines"), F.avg(days).alias("avg_days"), F.min(days).cast("bigint").alias("min_days"),
        F.max(days).cast("bigint").alias("max_days"), F.count_if(days == 0).alias("same_day"))


def discount_profit_bands(lines: DataFrame) -> DataFrame:
    return lines.groupBy("descuento").agg(
        _rows().alias("lines"), F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"),
        F.count_if(F.col("ganancia") < 0).alias("loss_lines"),
    ).withColumn("loss_share", F.col("loss_lines") / F.col("lines"))


def shipping_cost_share(lines: DataFrame) -> DataFrame:
    out = lines.groupBy("modo_envio", "prioridad").agg(
        F.sum("costo_envio").alias("shipping"), F.sum("monto_ventas").alias("sales"))
    return out.withColumn(
        "share", F.when(F.col("sales") != 0, F.col("shipping") / F.col("sales")))


def loss_making_orders(lines: DataFrame) -> DataFrame:
    totals = lines.where(F.col("orden_ID").isNotNull()).groupBy("orden_ID").agg(
        _rows().alias("lines"), F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"))
    return totals.where(F.col("profit") < 0)


def yoy_growth_by_market(lines: DataFrame) -> DataFrame:
    yearly = lines.where(F.col("order_date").isNotNull()).groupBy("mercado", _year().alias("anio")).agg(
        F.sum("monto_ventas").alias("sales"))
    # One row per market and year: the window holds a market's years only.
    w = Window.partitionBy("mercado").orderBy("anio")
    prev_year, prev_sales = F.lag("anio").over(w), F.lag("sales").over(w)
    out = yearly.withColumn("prev_sales", F.when(prev_year == F.col("anio") - 1, prev_sales))
    return out.withColumn(
        "growth", F.when(F.col("prev_sales") != 0, F.col("sales") / F.col("prev_sales") - 1))


def product_rank_in_subcategory(lines: DataFrame) -> DataFrame:
    """Dense rank of each product's sales in its sub-category, highest first.

    The distinct totals are ranked along one stored order, so a sub-category
    that holds most products is spread over many tasks.
    """
    per_product = (lines.groupBy("subcategoria", "producto_ID").agg(F.sum("monto_ventas").alias("sales"))
                   .where(F.col("sales").isNotNull()))
    # Stored, as sums of doubles can differ in their last digits when computed again.
    per_product = stored(per_product, "product-sales")
    totals = per_product.select("subcategoria", "sales").distinct()
    ordered = stored_in_order(totals, [F.col("subcategoria"), F.col("sales").desc()], "product-sales-order")
    ranks = with_rank(ordered, "_rank", ["subcategoria"]).select(
        F.col("subcategoria").alias("_sub"), F.col("sales").alias("_sales"), (F.col("_rank") + 1).cast("bigint").alias("sales_rank"))
    same = F.col("subcategoria").eqNullSafe(F.col("_sub")) & (F.col("sales") == F.col("_sales"))
    return per_product.join(ranks, same).select("subcategoria", "producto_ID", "sales", "sales_rank")


def _daily_sales(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.coalesce(F.sum("monto_ventas"), F.lit(0.0)).alias("day_sales"))


def running_sales_by_day(lines: DataFrame) -> DataFrame:
    """Daily sales and a running total per calendar year (a year's days form
    one window partition, at most 366 rows)."""
    daily = _daily_sales(lines)
    w = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("ytd_sales", F.sum("day_sales").over(w))


def moving_average_sales_7d(lines: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of daily sales, missing days as zero.

    Each day's total is sent to the ``days`` dates it contributes to and the
    contributions are summed per date: a plain aggregate, with no window over
    the whole calendar.
    """
    daily = _daily_sales(lines)
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "order_date", "day_sales")
    target = spread.select(F.date_add("order_date", F.col("_k")).alias("order_date"),
                           "day_sales", (F.col("_k") == 0).alias("_own"))
    return (target.groupBy("order_date")
            .agg(F.sum("day_sales").alias("_sum"), F.max("_own").alias("_own"))
            .where("_own")
            .select("order_date", (F.col("_sum") / days).alias("avg_7d")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    active = (lines.where(F.col("cliente_ID").isNotNull() & F.col("order_date").isNotNull())
              .select("cliente_ID", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = active.groupBy("cliente_ID").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("bigint")
    counts = (active.join(cohorts, "cliente_ID")
              .groupBy("cohort", since.alias("months_since")).agg(_rows().alias("active")))
    sizes = cohorts.groupBy("cohort").agg(_rows().alias("cohort_size"))
    return (counts.join(sizes, "cohort")
            .withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort", "months_since", "active", "cohort_size", "retention"))


def repeat_purchase_rate(lines: DataFrame) -> DataFrame:
    per_customer = lines.where(F.col("cliente_ID").isNotNull()).groupBy("cliente_ID").agg(
        F.first("segmento").alias("segmento"), F.count_distinct("orden_ID").alias("_orders"))
    return per_customer.groupBy("segmento").agg(
        _rows().alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
    ).withColumn("rate", F.col("repeat_customers") / F.col("customers"))


def interpurchase_days(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("cliente_ID").isNotNull() & F.col("order_date").isNotNull())
    per = dated.groupBy("cliente_ID").agg(
        F.count_distinct("order_date").alias("order_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"))
    return per.where(F.col("order_days") >= 2).select(
        "cliente_ID", "order_days", (F.col("_span") / (F.col("order_days") - 1)).alias("avg_gap_days"))


def repurchase_survival(lines: DataFrame) -> DataFrame:
    """How long customers of a segment wait before they order again: the share
    still waiting after each number of days (Kaplan and Meier's estimate).
    Waits that are still open count as long as they were observed."""
    dated = lines.where(F.col("cliente_ID").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy("cliente_ID", "order_date").agg(F.first("segmento").alias("segmento"))
    again = F.lead("order_date").over(Window.partitionBy("cliente_ID").orderBy("order_date"))
    waits = days.select("segmento", F.datediff(again, "order_date").alias("waited"),
                        F.when(again.isNull(), F.col("order_date")).alias("open_since"))
    # From here on, a segment has no more rows than the calendar has days, twice.
    counts = waits.groupBy("segmento", "waited", "open_since").agg(F.count(F.lit(1)).alias("waits"))
    # The last day of all is some customer's last one, and so the start of an open wait.
    last_day = F.max("open_since").over(Window.partitionBy(F.lit(0)))
    lengths = counts.select("segmento", F.coalesce("waited", F.datediff(last_day, "open_since")).cast("bigint").alias("days"),
                            "waits", F.when(F.col("waited").isNotNull(), F.col("waits")).otherwise(0).alias("ended"))
    by_length = lengths.groupBy("segmento", "days").agg(F.sum("waits").alias("waits"), F.sum("ended").alias("repurchased"))
    longer = Window.partitionBy("segmento").orderBy(F.desc("days"))
    ended = by_length.withColumn("at_risk", F.sum("waits").over(longer)).where("repurchased > 0")
    return ended.select("segmento", "days", "at_risk", "repurchased", F.product(1 - F.col("repurchased") / F.col("at_risk")).over(
        Window.partitionBy("segmento").orderBy("days")).alias("still_waiting"))


def pareto_customers(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """Top customers by sales until their running share reaches ``share``.

    Positions and running sums come from ``global_position`` (value-range
    partitions plus offsets), not from one window over all customers.
    """
    sales = (lines.groupBy("cliente_ID").agg(F.sum("monto_ventas").alias("sales"))
             .where(F.col("sales") > 0))
    # Stored once: every branch of the ranking must see the same floating-point
    # totals, which re-running the sums in another order need not reproduce.
    sales = sales.checkpoint()
    total = sales.agg(F.sum("sales")).scalar()
    ranked = global_position(
        sales, [F.col("sales").desc(), F.col("cliente_ID").asc_nulls_last()],
        position="rank", running={"_cum": "sales"})
    with_share = ranked.withColumn("cum_share", F.col("_cum") / total)
    # The last customer kept is the first whose running share reaches the target.
    cutoff = with_share.where(F.col("cum_share") >= share).agg(F.min("rank")).scalar()
    return (with_share.where(F.col("rank") <= cutoff)
            .select("rank", "cliente_ID", "sales", "cum_share"))


SEGMENT_COLUMNS = {"Consumer": "consumer", "Corporate": "corporate", "Home Office": "home_office"}


def sales_pivot_month_segment(lines: DataFrame) -> DataFrame:
    seg = F.col("segmento")
    bucket = F.lit("other")
    for value, name in reversed(SEGMENT_COLUMNS.items()):
        bucket = F.when(seg == value, F.lit(name)).otherwise(bucket)
    names = [*SEGMENT_COLUMNS.values(), "other"]
    pivoted = (lines.where(F.col("order_date").isNotNull())
               .withColumn("_seg", bucket)
               .groupBy(_year().alias("anio"), _month().alias("mes"))
               .pivot("_seg", names).agg(F.sum("monto_ventas")))
    return pivoted.select("anio", "mes", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def rollup_sales_geography(lines: DataFrame) -> DataFrame:
    out = lines.rollup("mercado", "pais", "estado").agg(
        F.grouping_id().alias("_gid"), F.sum("monto_ventas").alias("sales"), _rows().alias("lines"))
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return out.select(level.cast("bigint").alias("level"), "mercado", "pais", "estado", "sales", "lines")


def cube_segment_category(lines: DataFrame) -> DataFrame:
    out = lines.cube("segmento", "categoria").agg(
        F.grouping("segmento").alias("_gs"), F.grouping("categoria").alias("_gc"),
        F.sum("monto_ventas").alias("sales"), F.sum("ganancia").alias("profit"), _rows().alias("lines"))
    return out.select((F.col("_gs") == 0).alias("by_segment"), (F.col("_gc") == 0).alias("by_category"),
                      "segmento", "categoria", "sales", "profit", "lines")


QUARTILES = {"p25": 25, "p50": 50, "p75": 75, "p95": 95}


def sales_quantiles_by_subcategory(lines: DataFrame, ranges: int | None = None) -> DataFrame:
    """Exact nearest-rank quantiles of line sales per sub-category.

    Values are first counted per (sub-category, value), so repeated values
    travel once. Each value falls into one of about ``ranges`` value ranges
    (split points sampled once over all values); a running count runs per
    (sub-category, range), and a small table of range totals per
    sub-category turns it into the value's rank. For each quantile q the
    answer is the smallest value whose rank reaches ceil(q * n), computed
    with integer percentages to avoid rounding. A sub-category holding most
    rows is thus spread over all value ranges instead of one task.
    """
    value = "monto_ventas"
    # Stored, as the split points, the range totals and the running counts all read it.
    freq = stored(lines.where(F.col(value).isNotNull())
                  .groupBy("subcategoria", value).agg(_rows().alias("_c")), "value-counts")
    splits = range_splits(freq, [value], ranges)[value]
    ranged = Bucketizer(splits=splits, inputCol=value, outputCol="_r").transform(freq)
    cells = ranged.groupBy("subcategoria", "_r").agg(F.sum("_c").alias("_cell"))
    before = Window.partitionBy("subcategoria").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        F.col("subcategoria").alias("_g"), F.col("_r").alias("_rr"),
        F.coalesce(F.sum("_cell").over(before), F.lit(0)).alias("_off"),
        F.sum("_cell").over(Window.partitionBy("subcategoria")).alias("n"))
    upto = Window.partitionBy("subcategoria", "_r").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    run = ranged.withColumn("_run", F.sum("_c").over(upto))
    joined = run.join(offsets, run.subcategoria.eqNullSafe(offsets._g) & (run._r == offsets._rr))
    rank = F.col("_off") + F.col("_run")
    picks = [F.min(F.when(rank >= F.floor((F.col("n") * pct + 99) / 100), F.col(value))).alias(name)
             for name, pct in QUARTILES.items()]
    return joined.groupBy("subcategoria").agg(F.first("n").cast("bigint").alias("n"), *picks)


def rfm_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    dated = lines.where(F.col("cliente_ID").isNotNull() & F.col("order_date").isNotNull())
    ref = F.date_add(dated.agg(F.max("order_date")).scalar(), 1)
    per = dated.groupBy("cliente_ID").agg(
        F.max("order_date").alias("_last"), F.count_distinct("orden_ID").alias("frequency"),
        F.coalesce(F.sum("monto_ventas"), F.lit(0.0)).alias("monetary"))
    per = per.select("cliente_ID", F.datediff(ref, "_last").cast("bigint").alias("recency_days"),
                     "frequency", "monetary")
    # One row per customer, ranked three times: store it once in the
    # checkpoint folder so the extract is not re-read for every ranking and
    # every branch sees the same floating-point totals.
    per = per.checkpoint()
    n = per.agg(_rows()).scalar()
    measures = (("recency_days", True, "r_score"), ("frequency", False, "f_score"), ("monetary", False, "m_score"))
    cid = F.col("cliente_ID").asc()
    scored = per
    for measure, desc, score in measures:
        order = [F.col(measure).desc() if desc else F.col(measure).asc(), cid]
        ranked = global_position(scored, order, position="_p")
        scored = ranked.withColumn(score, (1 + F.floor(levels * (F.col("_p") - 1) / n)).cast("bigint")).drop("_p")
    return scored.select("cliente_ID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
