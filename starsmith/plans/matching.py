"""Customers registered under several ids, found by nearly equal names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starsmith.operators.components import components
from starsmith.operators.ordered import stored
from starsmith.plans.loads import staged_order_lines


def plain_form(name: str) -> str:
    """``name`` in lower case without accents, spaces and punctuation."""
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if c.isalpha() or c.isdecimal())


@F.pandas_udf(StringType())
def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def name_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that join all customers of ``names`` (customer_id, country,
    form) whose forms in one country are equal or one character apart.

    Each form is stood for by its smallest customer_id. Two forms differ by one
    replaced character if they are equal without the character at the same place,
    and by an inserted one if the longer without some character is the shorter. So
    the work grows with the length of the forms, and no two forms are compared.
    """
    forms = stored(names.groupBy("country", "form").agg(F.min("customer_id").alias("owner")), "name-forms")
    same = names.join(forms, ["country", "form"]).select(F.col("customer_id").alias("a"), F.col("owner").alias("b"))
    shorter = F.expr("transform(sequence(1, length(form)), i -> concat(left(form, i - 1), substring(form, i + 1)))")
    cut = forms.select("country", "owner", F.posexplode(shorter).alias("place", "rest"))
    # Such a group holds one form for each character at its place, so it stays small.
    alike = Window.partitionBy("country", "place", "rest")
    replaced = cut.select(F.col("owner").alias("a"), F.min("owner").over(alike).alias("b"))
    whole = forms.select("country", F.col("form").alias("rest"), F.col("owner").alias("b"))
    inserted = cut.join(whole, ["country", "rest"]).select(F.col("owner").alias("a"), "b")
    return same.unionByName(replaced).unionByName(inserted).where("a != b")


def matched_customers(staged: DataFrame) -> DataFrame:
    """customer_id, group_id and group_size of every customer in ``staged`` lines.

    Links carry on from customer to customer; a group is named after its smallest
    customer_id. A customer without a name or country is a group of its own.
    """
    named = staged.select("customer_id", "country", "customer_name").where("customer_id IS NOT NULL").distinct()
    forms = (named.where("country IS NOT NULL AND customer_name IS NOT NULL")
             .select("customer_id", "country", _plain_forms("customer_name").alias("form")).where("form != ''").distinct())
    groups = components(name_links(stored(forms, "customer-names"))).withColumnRenamed("node", "customer_id")
    grouped = named.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def customer_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of likely duplicates that each customer of the extract belongs to."""
    return matched_customers(staged_order_lines(spark, source_dir))
