"""Products to recommend to each customer, learnt from who bought what.

Purchases are implicit feedback: buying a product often is a stronger sign of liking it,
and not buying it a weak sign of not.  Alternating least squares fits a few factors to
each customer and product; their product is the score of a pair.

What a customer has bought is left out of the recommendations.  The model is therefore
asked for as many products beyond the wanted number as the customer knows, rounded up to
a power of two: customers are scored in a few groups, and the rows that this makes stay
within about twice the purchases.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.star import Dimensions
from tillroll.runtime import materialize
from tillroll.schemas import UNKNOWN_KEY

#: Settings of the model, and the seed that its factors start from.
SETTINGS = {"rank": 16, "maxIter": 10, "regParam": 1.0, "alpha": 1.0, "seed": 7}


def purchases(fact: DataFrame) -> DataFrame:
    """Completed lines of identified customers and known products."""
    return fact.where((F.col("is_completed") == 1) & (F.col("has_customer_id") == 1) & (F.col("product_key") != UNKNOWN_KEY))


def product_recommendations(fact: DataFrame, dims: Dimensions, as_of: dt.datetime, count: int = 10) -> DataFrame:
    """The ``count`` best products for each customer among those that only others bought before ``as_of``.

    Returns ``customer_id``, ``rank`` from 1, ``stock_code`` and ``score``.  A customer
    who already knows nearly everything gets what is left.
    """
    before = purchases(fact).where(F.col("invoice_datetime") < F.lit(as_of).cast("timestamp_ntz"))
    known = materialize(before.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).cast("float").alias("lines")))
    if known.isEmpty():
        return fact.sparkSession.createDataFrame([], "customer_id string, rank int, stock_code string, score double")
    model = ALS(userCol="customer_key", itemCol="product_key", ratingCol="lines", implicitPrefs=True, **SETTINGS).fit(known)
    power = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    customers = materialize(known.groupBy("customer_key").agg(power.alias("power")))
    highest = customers.agg(F.max("power")).first()[0]
    groups = [model.recommendForUserSubset(customers.where(F.col("power") == p), count + 2**p) for p in range(highest + 1)]
    scored = reduce(DataFrame.unionByName, groups).select("customer_key", F.inline("recommendations"))
    new = scored.join(known, ["customer_key", "product_key"], "left_anti")
    best = Window.partitionBy("customer_key").orderBy(F.desc("rating"), "product_key")
    ranked = new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return (
        ranked.join(dims.customer, "customer_key")
        .join(dims.product.select("product_key", "stock_code"), "product_key")
        .select("customer_id", "rank", "stock_code", F.col("rating").cast("double").alias("score"))
    )
