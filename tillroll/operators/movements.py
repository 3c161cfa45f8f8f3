"""What moves revenue: customers who come and go, and single lines of unusual size.

Lines are summed per month and customer, or per product and quantity, before
anything is ordered, so a customer or product with a large share of all lines
gives no task more than its months or its different quantities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.runtime import materialize, materialize_table


def revenue_change_drivers(analytics: DataFrame) -> DataFrame:
    """Each month's change in net revenue, by what its customers did since the month before.

    The month before is the nearest earlier one with dated lines.  Customers are
    'New', 'Continuing' or 'Returning' in a month, or 'Lapsed' if they were only in the
    month before; lines without a customer are 'Unidentified'.  The changes of a month
    add up to its change in net revenue.
    """
    calendar = [F.col("sales_year").alias("calendar_year"), F.col("sales_month").alias("calendar_month")]
    dated = analytics.where(F.col("invoice_date").isNotNull())
    net = F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,4)")
    sums = materialize(dated.groupBy(*calendar, fold(F.col("customer_id")).alias("customer")).agg(net.alias("net")))

    # one row per month, so a single task can number them
    months = sums.select("calendar_year", "calendar_month").distinct()
    months = materialize(months.withColumn("month", F.row_number().over(Window.orderBy("calendar_year", "calendar_month"))))
    visits = Window.partitionBy("customer").orderBy("month")
    seen = sums.join(months, ["calendar_year", "calendar_month"]).select(
        "customer", "month", "net",
        F.lag("month").over(visits).alias("last"), F.lag("net").over(visits).alias("last_net"), F.lead("month").over(visits).alias("next"),
    )
    stayed = F.col("last") == F.col("month") - 1
    driver = F.when(F.col("last").isNull(), "New").when(stayed, "Continuing").otherwise("Returning")
    named = lambda name: F.when(F.col("customer").isNull(), "Unidentified").otherwise(name).alias("driver")
    change = lambda value: value.cast("decimal(38,4)").alias("change")
    here = seen.select("month", named(driver), "customer", change(F.col("net") - F.when(stayed, F.col("last_net")).otherwise(0)))
    left = seen.where(F.col("next").isNull() | (F.col("next") > F.col("month") + 1))
    gone = left.select((F.col("month") + 1).alias("month"), named(F.lit("Lapsed")), "customer", change(-F.col("net")))
    # the first month has none before it, and nobody has lapsed in a month without lines
    return here.union(gone).where("month > 1").join(months, "month").groupBy("calendar_year", "calendar_month", "driver").agg(
        F.count("customer").alias("customers"), F.sum("change").cast("decimal(38,4)").alias("revenue_change")
    )


def unusual_quantities(analytics: DataFrame, factor: int = 100) -> DataFrame:
    """Completed lines of at least `factor` times their product's usual quantity.

    The usual quantity is the smallest that at least half of the product's lines don't
    exceed.  `month_share` is the line's part of all completed revenue of its month,
    NULL without a date.  Stock codes are compared ignoring letter case.
    """
    columns = ["analytics_id", "invoice_no", "stock_code", "quantity", "completed_revenue", "sales_year", "sales_month"]
    lines = materialize_table(analytics.where(F.col("is_completed") == 1).select(*columns), "completed-lines")
    product = fold(F.col("stock_code")).alias("product")
    usual = lines.where(F.col("stock_code").isNotNull()).groupBy(product).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY quantity)").cast("int").alias("usual_quantity")
    )
    months = lines.groupBy("sales_year", "sales_month").agg(F.sum("completed_revenue").alias("month_revenue"))
    # completed lines have a quantity of one or more, so smaller ones can't qualify
    large = lines.where(F.col("quantity") >= factor).withColumn("product", product).join(usual, "product")
    large = large.where(F.col("quantity") >= F.col("usual_quantity").cast("bigint") * factor)
    share = F.try_divide(F.col("completed_revenue").cast("double"), F.col("month_revenue").cast("double"))
    return large.join(months, ["sales_year", "sales_month"], "left").select(
        "analytics_id", "invoice_no", "stock_code", "quantity", "usual_quantity", "completed_revenue", share.alias("month_share")
    )
