"""Cheap exploration of the star's wide rows: sketches and a reproducible sample.

These trade exactness for bounded memory: HyperLogLog++ distinct counts and
Greenwald-Khanna quantile summaries keep a fixed-size state per group, so a
group holding a large share of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.plans.loads import staged_order_lines
from starsmith.plans.report_jobs import star_lines
from starsmith.plans.retail import reporting_lines


def distinct_customers_by_market(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customers per market (relative error ``rsd``)."""
    return lines.groupBy("mercado").agg(
        F.approx_count_distinct("cliente_ID", rsd).cast("double").alias("approx_customers"))


def sales_quantiles_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category;
    each is a value of the group, within about n / ``accuracy`` ranks."""
    q = F.percentile_approx("monto_ventas", [0.5, 0.9, 0.99], accuracy)
    out = lines.where(F.col("monto_ventas").isNotNull()).groupBy("categoria").agg(q.alias("_q"))
    return out.select("categoria", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counting per product aggregates partially before the shuffle, so even a
    product on a third of all lines moves one row per task; the threshold is
    a scalar subquery over the same counts.
    """
    counts = lines.groupBy("producto_ID").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "producto_ID", F.col("_n").cast("double").alias("est_lines"))


SAMPLE_COLUMNS = ("mercado", "orden_ID", "producto_ID", "cliente_ID", "order_date", "monto_ventas", "ganancia")


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42,
                 order_col: str = "row_ord") -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    The choice is a hash of the line's unique order value and the seed, so
    the same seed returns the same lines on any cluster layout, and every
    market is sampled at the same rate.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.col(order_col), F.lit(seed)), F.lit(scale))
    return lines.where(bucket < F.lit(int(fraction * scale))).select(*SAMPLE_COLUMNS)


def approx_distinct_customers_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers_by_market(star_lines(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_quantiles_by_category(star_lines(spark, source_dir, products=True))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_products(star_lines(spark, source_dir))


def stratified_sample_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = reporting_lines(staged_order_lines(spark, source_dir), extra=("row_ord",), products=False, customers=False)
    return sample_lines(lines)
