"""How invoices, descriptions and monthly figures changed after they were first recorded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, fold
from tillroll.operators.cleaning import classify, deduplicate, normalize_text, quality_flag
from tillroll.operators.enrichment import revenue_measures
from tillroll.runtime import materialize
from tillroll.schemas import CLEANED_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: str) -> Column:
    """UTC calendar day of a time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int"))


def counted_credits(analytics: DataFrame, credit_notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Units sold per invoice and product, and the credits that count against them.

    Credits without invoice, product or positive units, and those dated before the
    invoice's first sale (`_first`), don't count; an undated one does.
    """
    sales = analytics.where((F.col("transaction_status") == "Completed") & F.col("invoice_no").isNotNull())
    sold = sales.groupBy(fold("invoice_no").alias("_invoice"), fold("stock_code").alias("_code")).agg(
        F.min("invoice_no").alias("invoice_no"), F.sum("quantity").alias("_sold"), F.min("invoice_date").alias("_first")
    )
    known = sold.withColumn("_first", F.min("_first").over(Window.partitionBy("_invoice")))
    credits = (
        credit_notes.dropDuplicates(["credit_line_id"])
        .where(F.col("units") > 0)
        .select(fold(blank_to_null("invoice_no")).alias("_invoice"), fold(blank_to_null("stock_code")).alias("_code"), "credited_at", "units")
    )
    matched = credits.join(known.select("_invoice", "_code", "_first"), ["_invoice", "_code"])
    return sold, matched.where(~F.coalesce(F.col("credited_at") < F.col("_first"), F.lit(False)))


def invoice_reversals(analytics: DataFrame, credit_notes: DataFrame) -> DataFrame:
    """Per invoice, the share of its completed units that credit notes took back.

    Credits count up to the units sold of their product on that invoice.
    """
    sold, credits = counted_credits(analytics, credit_notes)
    counted = credits.groupBy("_invoice", "_code").agg(F.sum("units").alias("_credited"))
    per_invoice = (
        sold.join(counted, ["_invoice", "_code"], "left")
        .groupBy("_invoice")
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.sum("_sold").cast("bigint").alias("sold_units"),
            F.coalesce(F.sum(F.least("_sold", F.coalesce("_credited", F.lit(0)))), F.lit(0)).cast("bigint").alias("cancelled_units"),
        )
    )
    share = (F.col("cancelled_units") / F.col("sold_units")).cast("double")
    return per_invoice.select("invoice_no", "sold_units", "cancelled_units", share.alias("cancelled_share"))


def credit_note_delays(analytics: DataFrame, credit_notes: DataFrame) -> DataFrame:
    """Per product, within how many days of the sale half and nine tenths of its credits are issued.

    Credits are first counted per product and day of delay.  These counts add up over
    tasks and have few rows for any product, so the quantiles are exact at any size.
    """
    delay = F.date_diff(F.to_date("credited_at"), F.to_date("_first"))
    credits = counted_credits(analytics, credit_notes)[1].withColumn("_days", delay).where("_days is not null")
    days = credits.groupBy("_code", "_days").agg(F.count(F.lit(1)).alias("_n"))
    product = Window.partitionBy("_code")
    days = days.withColumn("_all", F.sum("_n").over(product)).withColumn("_within", F.sum("_n").over(product.orderBy("_days")))
    first_with = lambda percent: F.min(F.when(F.col("_within") * 100 >= F.col("_all") * percent, F.col("_days")))
    delays = days.groupBy("_code").agg(
        F.sum("_n").alias("credits"), first_with(50).alias("median_days"), first_with(90).alias("p90_days")
    )
    products = analytics.groupBy(fold("stock_code").alias("_code")).agg(F.min("stock_code").alias("stock_code"))
    return delays.join(products, "_code").select("stock_code", "credits", "median_days", "p90_days")


def product_description_history(analytics: DataFrame) -> DataFrame:
    """Each product's descriptions as periods of consecutive lines, in time order.

    Lines are sorted over the cluster, so a busy product spans several partitions.
    Each partition numbers its own stretches of equal descriptions.  One row per
    partition and product then tells how many periods lie before, and whether the
    first stretch goes on from the partition before.
    """
    named = analytics.dropna(subset=["stock_code", "product_description", "invoice_date"]).select(
        "analytics_id", "stock_code", "product_description", "invoice_date",
        fold("stock_code").alias("_code"), fold("product_description").alias("_text"),
    )
    ranged = materialize(named.repartitionByRange("_code", "invoice_date", "analytics_id").withColumn("_part", F.spark_partition_id()))
    in_time = Window.partitionBy("_part", "_code").orderBy("invoice_date", "analytics_id")
    starts = F.coalesce(F.col("_text") != F.lag("_text").over(in_time), F.lit(True)).cast("bigint")
    lines = ranged.withColumn("_starts", starts).withColumn("_stretch", F.sum("_starts").over(in_time))
    summary = lambda count: (
        F.min("stock_code").alias("stock_code"),
        F.min("product_description").alias("product_description"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(count).alias("line_count"),
    )
    lines = lines.withColumns({"first_seen": F.col("invoice_date"), "last_seen": F.col("invoice_date")})
    stretches = materialize(lines.groupBy("_part", "_code", "_stretch", "_text").agg(*summary(F.lit(1))))

    edges = stretches.groupBy("_part", "_code").agg(
        F.max("_stretch").alias("_count"), F.min_by("_text", "_stretch").alias("_head"), F.max_by("_text", "_stretch").alias("_tail")
    )
    in_order = Window.partitionBy("_code").orderBy("_part")
    goes_on = F.coalesce(F.col("_head") == F.lag("_tail").over(in_order), F.lit(False)).cast("bigint")
    so_far = edges.withColumn("_new", F.col("_count") - goes_on).withColumn("_before", F.sum("_new").over(in_order) - F.col("_count"))
    numbered = stretches.join(so_far.select("_part", "_code", "_before"), ["_part", "_code"])
    periods = numbered.groupBy("_code", (F.col("_stretch") + F.col("_before")).alias("period")).agg(*summary("line_count"))
    spelling = stretches.groupBy("_code").agg(F.min("stock_code").alias("stock_code"))
    return periods.drop("stock_code").join(spelling, "_code").select(
        "stock_code", "period", "product_description", "first_seen", "last_seen", "line_count"
    )


def revenue_restatements(staging: DataFrame) -> DataFrame:
    """Net revenue of each invoice month as it was known after each month of loading."""
    lines = classify(deduplicate(normalize_text(staging)), ("imported_at",)).where("invoice_date is not null")
    loaded = utc_day("imported_at")
    added = lines.groupBy(
        F.year("invoice_date").cast("smallint").alias("sales_year"),
        F.month("invoice_date").cast("tinyint").alias("sales_month"),
        F.year(loaded).cast("smallint").alias("load_year"),
        F.month(loaded).cast("tinyint").alias("load_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines_added"),
        F.coalesce(F.sum(revenue_measures(lines)["net_revenue"]), F.lit(0)).cast("decimal(38,4)").alias("net_revenue_added"),
    )
    # one row for each pair of months
    so_far = Window.partitionBy("sales_year", "sales_month").orderBy("load_year", "load_month")
    return added.withColumn("net_revenue_known", F.sum("net_revenue_added").over(so_far).cast("decimal(38,4)"))


REPAIRED = ("invoice_date", "customer_id", "country")


def repair_invoice_gaps(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines with a missing date, customer or country taken from their invoice.

    A value is filled only if all other lines of the invoice that have one agree.
    Lines that miss nothing don't look up their invoice.
    """
    key = lambda c: F.col(c) if c == "invoice_date" else fold(c)
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in REPAIRED])
    agreed = [F.when(F.min(key(c)) == F.max(key(c)), F.min(c)).alias(f"_{c}") for c in REPAIRED]
    invoices = cleaned.where("invoice_no is not null").groupBy(fold("invoice_no").alias("_invoice")).agg(*agreed)
    lines = cleaned.where(~complete).withColumn("_invoice", fold("invoice_no")).join(invoices, "_invoice", "left")
    gained = sum((F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in REPAIRED)
    lines = lines.withColumn("filled_columns", gained).withColumns({c: F.coalesce(c, f"_{c}") for c in REPAIRED})
    columns = [*[c for c in CLEANED_COLUMNS if c != "cleaned_at"], "filled_columns"]
    whole = cleaned.where(complete).withColumn("filled_columns", F.lit(0))
    return whole.select(*columns).union(lines.select(*columns)).withColumn("data_quality_flag", quality_flag())
