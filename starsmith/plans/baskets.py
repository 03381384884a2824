"""Market-basket mining over orders.

A basket is the set of distinct non-null product ids of one order. Pairs are
counted within each order, which holds a handful of products. Larger sets and
rules come from Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``), which
grows them from per-item conditional trees spread over the cluster.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.operators.ordered import stored
from starsmith.plans.loads import staged_order_lines
from starsmith.plans.report_jobs import star_lines

#: Partners of a product that are joined together.
BLOCK = 32


def order_baskets(lines: DataFrame) -> DataFrame:
    """One row per order with at least one product: ``items``, sorted by code point."""
    known = lines.where(F.col("orden_ID").isNotNull() & F.col("producto_ID").isNotNull())
    return known.groupBy("orden_ID").agg(F.array_sort(F.collect_set("producto_ID")).alias("items"))


def _fit(baskets: DataFrame, min_count: int, baskets_n: int, min_confidence: float = 0.0):
    # FP-growth takes a support fraction and rounds the count up; half a
    # basket below the target count keeps the cut exact.
    fraction = (min_count - 0.5) / max(baskets_n, 1)
    return FPGrowth(itemsCol="items", minSupport=fraction, minConfidence=min_confidence).fit(baskets)


def default_min_support(baskets_n: int) -> int:
    return max(3, math.ceil(0.001 * baskets_n))


def frequent_sets(lines: DataFrame, min_count: int | None = None) -> DataFrame:
    """Item sets in at least ``min_count`` baskets: items, size, support."""
    baskets = order_baskets(lines)
    n = baskets.count()
    model = _fit(baskets, min_count or default_min_support(n), n)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("bigint").alias("size"),
                       F.col("freq").cast("bigint").alias("support"))


def pairs_in_baskets(bought: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs (item_a < item_b) in at least ``min_orders`` baskets of
    ``bought`` (distinct orden_ID, producto_ID). Products in fewer baskets are
    in no such pair and are left out before pairing."""
    often = bought.groupBy("producto_ID").count().where(F.col("count") >= min_orders).select("producto_ID")
    baskets = bought.join(often, "producto_ID", "left_semi").groupBy("orden_ID").agg(
        F.array_sort(F.collect_list("producto_ID")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("_at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def products_in_orders(lines: DataFrame) -> DataFrame:
    """Distinct (orden_ID, producto_ID) of ``lines``, nulls left out."""
    return lines.select("orden_ID", "producto_ID").dropna().distinct()


def _reachable(owned: DataFrame, ranked: DataFrame, bars: DataFrame, most: int) -> DataFrame:
    """The rules of ``ranked`` that can still give a customer one of its ``most`` best
    products: (cliente_ID, item_b, score).

    A customer with n products finds its best among the first n + ``most`` partners of
    each, none below its bar. Partners are joined in blocks, so no others are read.
    """
    lengths = ranked.groupBy("item_a").agg(F.max("place").alias("length"))
    sizes = owned.groupBy("cliente_ID").agg(F.count(F.lit(1)).alias("has")).join(bars, "cliente_ID", "left")
    reach = owned.join(sizes, "cliente_ID").join(lengths, "item_a").withColumn("reach", F.least("length", F.col("has") + most))
    blocks = reach.select("cliente_ID", "item_a", "bar", "reach", F.explode(F.sequence(F.lit(0), F.expr(f"(reach - 1) div {BLOCK}"))).alias("block"))
    found = blocks.join(ranked.withColumn("block", F.expr(f"(place - 1) div {BLOCK}")), ["item_a", "block"])
    return found.where((F.col("place") <= F.col("reach")) & (F.col("score") >= F.coalesce("bar", F.lit(0.0)))).select("cliente_ID", "item_b", "score")


def recommendations(purchases: DataFrame, most: int = 5, min_orders: int = 3) -> DataFrame:
    """Up to ``most`` products for each customer of ``purchases`` (cliente_ID,
    orden_ID, producto_ID) among those that it has not bought.

    A product scores the highest confidence of any rule from a product that
    the customer has bought: the share of that product's baskets that hold
    both. Ties go to the smaller id.

    The first partners of each product give every customer a bar, the score of its
    last place so far. Only rules that reach it are then compared.
    """
    bought = products_in_orders(purchases)
    pairs = pairs_in_baskets(bought, min_orders)
    both = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "orders"))
    sizes = bought.groupBy(F.col("producto_ID").alias("item_a")).agg(F.count(F.lit(1)).alias("baskets"))
    confidence = both.join(sizes, "item_a").select("item_a", "item_b", (F.col("orders") / F.col("baskets")).alias("score"))
    partners = Window.partitionBy("item_a").orderBy(F.desc("score"), "item_b")
    ranked = stored(confidence.withColumn("place", F.row_number().over(partners)), "ranked-partners")
    owned = stored(purchases.select("cliente_ID", F.col("producto_ID").alias("item_a")).dropna().distinct(), "owned-products")
    order = Window.partitionBy("cliente_ID").orderBy(F.desc("score"), "item_b")

    def best(rules: DataFrame) -> DataFrame:
        scored = rules.groupBy("cliente_ID", "item_b").agg(F.max("score").alias("score"))
        fresh = scored.join(owned.withColumnRenamed("item_a", "item_b"), ["cliente_ID", "item_b"], "left_anti")
        return fresh.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= most)

    first = best(owned.join(ranked.where(F.col("place") <= most), "item_a").select("cliente_ID", "item_b", "score"))
    bars = stored(first.where(F.col("position") == most).select("cliente_ID", F.col("score").alias("bar")), "customer-bars")
    return best(_reachable(owned, ranked, bars, most)).select(
        F.col("cliente_ID").alias("customer_id"), "position", F.col("item_b").alias("product_id"), "score")


def rules(lines: DataFrame, min_confidence: float = 0.2, min_count: int | None = None) -> DataFrame:
    """Rules antecedent -> consequent over frequent sets, with the set's
    support, confidence and lift."""
    baskets = order_baskets(lines)
    n = baskets.count()
    model = _fit(baskets, min_count or default_min_support(n), n, min_confidence)
    r = model.associationRules
    return r.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("support"),
        F.col("confidence"), F.col("lift"))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return pairs_in_baskets(products_in_orders(star_lines(spark, source_dir)))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five products that each customer has not bought, by what orders combine."""
    lines = staged_order_lines(spark, source_dir)
    return recommendations(lines.select(F.col("customer_id").alias("cliente_ID"), F.col("order_id").alias("orden_ID"),
                                        F.col("product_id").alias("producto_ID")))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_sets(star_lines(spark, source_dir))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules(star_lines(spark, source_dir))
