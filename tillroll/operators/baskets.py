"""Market baskets: products bought together on completed invoices.

A basket is the set of known products (key other than 1) on the completed
fact lines of one invoice (number compared ignoring case).  Sets are counted
level by level and no further than the size asked for: products that are rare by
themselves are dropped before pairs are formed, and triples are formed only from
pairs that are frequent.  Counts are partly summed before each shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators.star import Dimensions
from tillroll.runtime import materialize
from tillroll.schemas import UNKNOWN_KEY


def basket_items(fact: DataFrame) -> DataFrame:
    """Distinct ``basket`` (completed invoice) and ``item`` (product key)."""
    lines = fact.where(
        (F.col("is_completed") == 1)
        & (F.col("product_key") != UNKNOWN_KEY)
        & F.col("invoice_no").isNotNull()
    )
    return lines.select(fold(F.col("invoice_no")).alias("basket"), F.col("product_key").alias("item")).distinct()


def _frequent(sets: DataFrame, names: list[str], least: int) -> DataFrame:
    """Sets in at least ``least`` baskets; ``names`` hold their items in ascending order."""
    counts = sets.groupBy(*names).agg(F.count(F.lit(1)).alias("basket_count"))
    return materialize(counts.where(F.col("basket_count") >= least))


def count_itemsets(items: DataFrame, least: int, max_size: int) -> list[DataFrame]:
    """Frequent sets of 1, 2, ... ``max_size`` (at most 3) items, one table for each size."""
    singles = _frequent(items, ["item"], least)
    found = [singles.withColumnRenamed("item", "a")]
    if max_size == 1:
        return found
    baskets = (
        items.join(singles.select("item"), "item", "left_semi")
        .groupBy("basket")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .where(F.size("items") > 1)
    )
    first = baskets.select("basket", "items", F.posexplode("items").alias("at", "a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = first.select("basket", "a", F.explode(later).alias("b"))
    found.append(_frequent(pairs, ["a", "b"], least))
    if max_size == 2:
        return found
    frequent = found[1].select("a", "b")
    partners = materialize(
        pairs.join(frequent, ["a", "b"], "left_semi")
        .groupBy("basket", "a")
        .agg(F.array_sort(F.collect_set("b")).alias("items"))
        .where(F.size("items") > 1)
    )
    second = partners.select("a", "items", F.posexplode("items").alias("at", "b"))
    triples = second.select("a", "b", F.explode(later).alias("c")).join(
        frequent.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi"
    )
    return [*found, _frequent(triples, ["a", "b", "c"], least)]


def frequent_itemsets(fact: DataFrame, min_support: float = 0.01, max_size: int = 3) -> DataFrame:
    items = materialize(basket_items(fact))
    total = items.select("basket").distinct().count()
    least = max(1, math.ceil(min_support * total - 1e-9))
    out = None
    for size, found in enumerate(count_itemsets(items, least, max_size), start=1):
        rows = found.select(
            F.array(*"abc"[:size]).cast("array<int>").alias("items"),
            F.lit(size).cast("int").alias("item_count"),
            "basket_count",
            (F.col("basket_count") / F.lit(max(total, 1))).cast("double").alias("support"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def product_pairs(fact: DataFrame, dims: Dimensions, min_invoices: int = 10) -> DataFrame:
    pairs = count_itemsets(materialize(basket_items(fact)), min_invoices, 2)[1].select(
        F.col("a").alias("product_key_a"), F.col("b").alias("product_key_b"), F.col("basket_count").alias("invoice_count")
    )
    codes = dims.product.select("product_key", "stock_code")
    a = codes.select(F.col("product_key").alias("product_key_a"), F.col("stock_code").alias("stock_code_a"))
    b = codes.select(F.col("product_key").alias("product_key_b"), F.col("stock_code").alias("stock_code_b"))
    return pairs.join(a, "product_key_a").join(b, "product_key_b").select(
        "product_key_a", "product_key_b", "stock_code_a", "stock_code_b", "invoice_count"
    )
