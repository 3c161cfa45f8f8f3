"""Column names and explicit schemas of every warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in export order.
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id", "country")

# The same columns after cleaning, where description is renamed.
CLEANED_BUSINESS_COLUMNS = tuple(
    "product_description" if c == "description" else c for c in BUSINESS_COLUMNS
)
CLEANED_TEXT_COLUMNS = tuple(
    "product_description" if c == "description" else c for c in TEXT_COLUMNS
)

PRICE = T.DecimalType(12, 4)
MONEY = T.DecimalType(18, 4)

# Column names of the staged CSV header, matched ignoring case.
EXPORT_HEADER = (
    "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"
)

STAGING = T.StructType(
    [
        T.StructField("staging_id", T.LongType(), False),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("imported_at", T.TimestampType()),
    ]
)

CLEANED_COLUMNS = (
    "cleaned_id",
    "source_staging_id",
    "invoice_no",
    "stock_code",
    "product_description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "transaction_status",
    "data_quality_flag",
    "cleaned_at",
)

ANALYTICS_COLUMNS = (
    "analytics_id",
    "source_cleaned_id",
    "source_staging_id",
    "invoice_no",
    "stock_code",
    "product_description",
    "quantity",
    "invoice_date",
    "invoice_date_only",
    "unit_price",
    "customer_id",
    "country",
    "transaction_status",
    "data_quality_flag",
    "transaction_value",
    "completed_revenue",
    "cancelled_value",
    "adjustment_value",
    "net_revenue",
    "sales_year",
    "sales_quarter",
    "sales_month",
    "sales_month_name",
    "sales_week",
    "sales_day",
    "sales_day_name",
    "sales_hour",
    "is_weekend",
    "is_completed",
    "is_cancelled",
    "is_adjustment",
    "is_review",
    "has_customer_id",
    "created_at",
)

MEASURES = (
    "transaction_value",
    "completed_revenue",
    "cancelled_value",
    "adjustment_value",
    "net_revenue",
)
INDICATORS = ("is_completed", "is_cancelled", "is_adjustment", "is_review", "has_customer_id")

DIM_DATE_COLUMNS = (
    "date_key",
    "full_date",
    "calendar_year",
    "calendar_quarter",
    "calendar_month",
    "month_name",
    "week_of_year",
    "day_of_month",
    "day_name",
    "day_of_week",
    "is_weekend",
)

FACT_COLUMNS = (
    "sales_key",
    "source_analytics_id",
    "date_key",
    "product_key",
    "customer_key",
    "country_key",
    "invoice_no",
    "invoice_datetime",
    "sales_hour",
    "quantity",
    "unit_price",
    "transaction_status",
    "data_quality_flag",
    *MEASURES,
    "is_completed",
    "is_cancelled",
    "is_adjustment",
    "is_review",
    "has_customer_id",
    "created_at",
)

AUDIT_LOG = T.StructType(
    [
        T.StructField("audit_id", T.LongType(), False),
        T.StructField("pipeline_step", T.StringType(), False),
        T.StructField("source_rows", T.LongType(), False),
        T.StructField("output_rows", T.LongType(), False),
        T.StructField("rows_removed", T.LongType()),
        T.StructField("executed_at", T.TimestampType(), False),
    ]
)

# Transaction statuses and quality flags, in the order their rules are tried.
STATUSES = ("Cancelled", "Adjustment", "Completed", "Review")
QUALITY_FLAGS = (
    "Missing Invoice Number",
    "Missing Stock Code",
    "Missing Description",
    "Missing Customer ID",
    "Missing Country",
    "Negative Unit Price",
    "Zero Unit Price",
    "Zero Quantity",
    "Valid",
)

# Members that stand for a missing value in the dimensions.
UNKNOWN_PRODUCT_CODE = "UNKNOWN"
UNKNOWN_PRODUCT_DESCRIPTION = "Unknown Product"
UNAVAILABLE_DESCRIPTION = "Description Unavailable"
UNKNOWN_CUSTOMER = "UNKNOWN"
UNKNOWN_COUNTRY = "Unknown"
UNKNOWN_KEY = 1

# Stage names of the audit log, in run order.
STAGE_CLEANED = "staging_to_cleaned"
STAGE_ANALYTICS = "cleaned_to_analytics"
STAGE_FACT = "analytics_to_fact_sales"
