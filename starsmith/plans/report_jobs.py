"""Report jobs: each reads ``order_lines`` from a source folder, derives the
star's wide rows with Spark and runs one report of ``starsmith.plans.reports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsmith.plans import reports
from starsmith.plans.loads import staged_order_lines
from starsmith.plans.retail import reporting_lines


def star_lines(spark: SparkSession, source_dir: str, *, products: bool = False,
               customers: bool = False) -> DataFrame:
    """The star's wide rows for the ``order_lines`` of ``source_dir``, with the
    first-seen attributes of products and customers only where asked for."""
    return reporting_lines(staged_order_lines(spark, source_dir), products=products, customers=customers)


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_by_category(star_lines(spark, source_dir, products=True))


def sales_by_market_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_market_year(star_lines(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(star_lines(spark, source_dir))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifetime_summary(star_lines(spark, source_dir))


def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_profit(star_lines(spark, source_dir, products=True))


def ship_delay_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_delay_stats(star_lines(spark, source_dir))


def discount_profit_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.discount_profit_bands(star_lines(spark, source_dir))


def shipping_cost_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_cost_share(star_lines(spark, source_dir))


def loss_making_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.loss_making_orders(star_lines(spark, source_dir))


def yoy_growth_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yoy_growth_by_market(star_lines(spark, source_dir))


def product_rank_in_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_rank_in_subcategory(star_lines(spark, source_dir, products=True))


def running_sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.running_sales_by_day(star_lines(spark, source_dir))


def moving_average_sales_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.moving_average_sales_7d(star_lines(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cohort_retention(star_lines(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(star_lines(spark, source_dir, customers=True))


def interpurchase_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.interpurchase_days(star_lines(spark, source_dir))


def repurchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repurchase_survival(star_lines(spark, source_dir, customers=True))


def pareto_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pareto_customers(star_lines(spark, source_dir))


def sales_pivot_month_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_pivot_month_segment(star_lines(spark, source_dir, customers=True))


def rollup_sales_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rollup_sales_geography(star_lines(spark, source_dir))


def cube_segment_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cube_segment_category(star_lines(spark, source_dir, products=True, customers=True))


def sales_quantiles_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_quantiles_by_subcategory(star_lines(spark, source_dir, products=True))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_scores(star_lines(spark, source_dir))
