"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each constant states, as plain SQL over the views ``invoice_lines`` and
``audit_entries``, what one job must return.  The tests run these on DuckDB
and compare them with the Spark jobs.  The shared prefix ``WAREHOUSE_CTES``
rebuilds the layers (cleaned, analytics, dimensions, fact) in the most direct
form, without any of the distribution concerns of the Spark code.

Load-time columns (``cleaned_at``, ``created_at``) are left out: they hold the
time of the run.  Integer results are cast to BIGINT, rounded money to
DECIMAL(38,2), and ratios are rounded with exact integer arithmetic.
"""

from __future__ import annotations

# Layers, from staged lines to the star schema.
WAREHOUSE_CTES = """
WITH normalized AS (
    SELECT line_id AS staging_id,
           NULLIF(trim(invoice_no, ' '), '') AS invoice_no,
           NULLIF(trim(stock_code, ' '), '') AS stock_code,
           NULLIF(trim(description, ' '), '') AS product_description,
           quantity, invoice_date, unit_price,
           NULLIF(trim(customer_id, ' '), '') AS customer_id,
           NULLIF(trim(country, ' '), '') AS country
    FROM invoice_lines
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY upper(invoice_no), upper(stock_code), upper(product_description), quantity,
                     invoice_date, unit_price, upper(customer_id), upper(country)
        ORDER BY staging_id) AS copy_rank
    FROM normalized
),
cleaned AS (
    SELECT staging_id AS cleaned_id, staging_id AS source_staging_id,
           invoice_no, stock_code, product_description, quantity, invoice_date, unit_price,
           customer_id, country,
           CASE WHEN upper(substr(invoice_no, 1, 1)) = 'C' THEN 'Cancelled'
                WHEN quantity < 0 THEN 'Adjustment'
                WHEN quantity > 0 AND unit_price > 0 THEN 'Completed'
                ELSE 'Review' END AS transaction_status,
           CASE WHEN invoice_no IS NULL THEN 'Missing Invoice Number'
                WHEN stock_code IS NULL THEN 'Missing Stock Code'
                WHEN product_description IS NULL THEN 'Missing Description'
                WHEN customer_id IS NULL THEN 'Missing Customer ID'
                WHEN country IS NULL THEN 'Missing Country'
                WHEN unit_price < 0 THEN 'Negative Unit Price'
                WHEN unit_price = 0 THEN 'Zero Unit Price'
                WHEN quantity = 0 THEN 'Zero Quantity'
                ELSE 'Valid' END AS data_quality_flag
    FROM ranked WHERE copy_rank = 1
),
valued AS (
    SELECT *, CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,4)) AS v FROM cleaned
),
analytics AS (
    SELECT cleaned_id AS analytics_id, cleaned_id AS source_cleaned_id, source_staging_id,
           invoice_no, stock_code, product_description, quantity, invoice_date,
           CAST(invoice_date AS DATE) AS invoice_date_only, unit_price, customer_id, country,
           transaction_status, data_quality_flag,
           v AS transaction_value,
           CAST(CASE WHEN transaction_status = 'Completed' THEN v ELSE 0 END AS DECIMAL(18,4)) AS completed_revenue,
           CAST(CASE WHEN transaction_status = 'Cancelled' THEN abs(v) ELSE 0 END AS DECIMAL(18,4)) AS cancelled_value,
           CAST(CASE WHEN transaction_status = 'Adjustment' THEN abs(v) ELSE 0 END AS DECIMAL(18,4)) AS adjustment_value,
           CAST(CASE WHEN transaction_status IN ('Completed', 'Cancelled') THEN v ELSE 0 END AS DECIMAL(18,4)) AS net_revenue,
           CAST(year(invoice_date) AS SMALLINT) AS sales_year,
           CAST(quarter(invoice_date) AS TINYINT) AS sales_quarter,
           CAST(month(invoice_date) AS TINYINT) AS sales_month,
           monthname(invoice_date) AS sales_month_name,
           CAST(weekofyear(invoice_date) AS TINYINT) AS sales_week,
           CAST(day(invoice_date) AS TINYINT) AS sales_day,
           dayname(invoice_date) AS sales_day_name,
           CAST(hour(invoice_date) AS TINYINT) AS sales_hour,
           CAST(CASE WHEN dayofweek(invoice_date) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
           CAST(CASE WHEN transaction_status = 'Completed' THEN 1 ELSE 0 END AS TINYINT) AS is_completed,
           CAST(CASE WHEN transaction_status = 'Cancelled' THEN 1 ELSE 0 END AS TINYINT) AS is_cancelled,
           CAST(CASE WHEN transaction_status = 'Adjustment' THEN 1 ELSE 0 END AS TINYINT) AS is_adjustment,
           CAST(CASE WHEN transaction_status = 'Review' THEN 1 ELSE 0 END AS TINYINT) AS is_review,
           CAST(CASE WHEN customer_id IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS has_customer_id
    FROM valued
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
           d AS full_date,
           CAST(year(d) AS SMALLINT) AS calendar_year,
           CAST(quarter(d) AS TINYINT) AS calendar_quarter,
           CAST(month(d) AS TINYINT) AS calendar_month,
           monthname(d) AS month_name,
           CAST(weekofyear(d) AS TINYINT) AS week_of_year,
           CAST(day(d) AS TINYINT) AS day_of_month,
           dayname(d) AS day_name,
           CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week,
           CAST(CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend
    FROM (SELECT DISTINCT invoice_date_only AS d FROM analytics WHERE invoice_date_only IS NOT NULL)
),
product_pairs_counted AS (
    SELECT upper(stock_code) AS f, upper(product_description) AS df, count(*) AS n,
           min(stock_code) AS code, min(product_description) AS d
    FROM analytics WHERE stock_code IS NOT NULL GROUP BY 1, 2
),
product_best AS (
    SELECT f, min(code) OVER (PARTITION BY f) AS stock_code, d,
           row_number() OVER (PARTITION BY f ORDER BY n DESC, df ASC NULLS FIRST) AS rn
    FROM product_pairs_counted
),
dim_product AS (
    SELECT 1 AS product_key, 'UNKNOWN' AS stock_code, 'Unknown Product' AS product_description
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY f) + 1 AS INTEGER), stock_code,
           coalesce(d, 'Description Unavailable')
    FROM product_best WHERE rn = 1 AND f <> 'UNKNOWN'
),
dim_customer AS (
    SELECT 1 AS customer_key, 'UNKNOWN' AS customer_id
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY f) + 1 AS INTEGER), shown
    FROM (SELECT upper(customer_id) AS f, min(customer_id) AS shown FROM analytics
          WHERE customer_id IS NOT NULL GROUP BY 1)
    WHERE f <> 'UNKNOWN'
),
dim_country AS (
    SELECT 1 AS country_key, 'Unknown' AS country_name
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY f) + 1 AS INTEGER), shown
    FROM (SELECT upper(country) AS f, min(country) AS shown FROM analytics
          WHERE country IS NOT NULL GROUP BY 1)
    WHERE f <> 'UNKNOWN'
),
fact AS (
    SELECT a.analytics_id AS sales_key, a.analytics_id AS source_analytics_id,
           CAST(year(a.invoice_date_only) * 10000 + month(a.invoice_date_only) * 100
                + day(a.invoice_date_only) AS INTEGER) AS date_key,
           p.product_key, c.customer_key, k.country_key,
           a.invoice_no, a.invoice_date AS invoice_datetime, a.sales_hour, a.quantity, a.unit_price,
           a.transaction_status, a.data_quality_flag,
           a.transaction_value, a.completed_revenue, a.cancelled_value, a.adjustment_value,
           a.net_revenue, a.is_completed, a.is_cancelled, a.is_adjustment, a.is_review,
           a.has_customer_id
    FROM analytics a
    JOIN dim_product p ON upper(coalesce(a.stock_code, 'UNKNOWN')) = upper(p.stock_code)
    JOIN dim_customer c ON upper(coalesce(a.customer_id, 'UNKNOWN')) = upper(c.customer_id)
    JOIN dim_country k ON upper(coalesce(a.country, 'Unknown')) = upper(k.country_name)
    WHERE a.invoice_date IS NOT NULL
),
lookup AS (
    SELECT a.*, dd.date_key, p.product_key, c.customer_key, k.country_key
    FROM analytics a
    LEFT JOIN dim_date dd
        ON dd.date_key = CAST(year(a.invoice_date_only) * 10000 + month(a.invoice_date_only) * 100
                              + day(a.invoice_date_only) AS INTEGER)
    LEFT JOIN dim_product p ON upper(a.stock_code) = upper(p.stock_code)
    LEFT JOIN dim_customer c ON upper(coalesce(a.customer_id, 'UNKNOWN')) = upper(c.customer_id)
    LEFT JOIN dim_country k ON upper(coalesce(a.country, 'Unknown')) = upper(k.country_name)
),
raw AS (
    SELECT line_id, NULLIF(invoice_no, '') AS invoice_no, NULLIF(stock_code, '') AS stock_code,
           NULLIF(description, '') AS description, quantity, invoice_date, unit_price,
           NULLIF(customer_id, '') AS customer_id, NULLIF(country, '') AS country
    FROM invoice_lines
)
"""


def _half_up(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 places, in exact integer arithmetic."""
    return (
        f"CASE WHEN ({whole}) = 0 THEN NULL ELSE "
        f"CAST((CAST({part} AS HUGEINT) * 20000 + ({whole})) // (2 * CAST({whole} AS HUGEINT)) AS DOUBLE) / 100 END"
    )


def _half_even(part: str, whole: str) -> str:
    """100 * part / whole rounded half to even to 2 places, in exact integer arithmetic."""
    q = f"((CAST({part} AS HUGEINT) * 10000) // ({whole}))"
    r = f"((CAST({part} AS HUGEINT) * 10000) % ({whole}))"
    return (
        f"CASE WHEN ({whole}) = 0 THEN NULL ELSE CAST("
        f"CASE WHEN 2 * {r} > ({whole}) THEN {q} + 1 "
        f"WHEN 2 * {r} = ({whole}) THEN {q} + ({q} % 2) ELSE {q} END AS DOUBLE) / 100 END"
    )


def _money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


CLEANED_LAYER_SQL = WAREHOUSE_CTES + "SELECT * FROM cleaned"
ANALYTICS_LAYER_SQL = WAREHOUSE_CTES + "SELECT * FROM analytics"
DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
DIM_COUNTRY_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_country"
FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"

DUPLICATE_SURPLUS_SQL = WAREHOUSE_CTES + """
SELECT r.staging_id AS line_id,
       min(r.staging_id) OVER (PARTITION BY upper(r.invoice_no), upper(r.stock_code),
           upper(r.product_description), r.quantity, r.invoice_date, r.unit_price,
           upper(r.customer_id), upper(r.country)) AS kept_line_id,
       CAST(r.copy_rank AS INTEGER) AS duplicate_rank,
       i.invoice_no, i.stock_code, i.description, i.quantity, i.invoice_date, i.unit_price,
       i.customer_id, i.country
FROM ranked r JOIN invoice_lines i ON i.line_id = r.staging_id
QUALIFY r.copy_rank > 1
"""

STATUS_DISTRIBUTION_SQL = WAREHOUSE_CTES + f"""
SELECT transaction_status, CAST(count(*) AS BIGINT) AS total_rows,
       {_half_up('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM cleaned GROUP BY 1
"""

STATUS_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT transaction_status, CAST(count(*) AS BIGINT) AS total_rows FROM cleaned GROUP BY 1
"""

QUALITY_FLAG_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT data_quality_flag, CAST(count(*) AS BIGINT) AS total_rows FROM cleaned GROUP BY 1
"""

MISSING_CUSTOMER_COUNT_SQL = WAREHOUSE_CTES + """
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer_ids FROM cleaned
"""

RESIDUAL_DUPLICATES_SQL = WAREHOUSE_CTES + """
SELECT min(invoice_no) AS invoice_no, min(stock_code) AS stock_code,
       min(product_description) AS product_description, quantity, invoice_date, unit_price,
       min(customer_id) AS customer_id, min(country) AS country, CAST(count(*) AS BIGINT) AS row_count
FROM cleaned
GROUP BY upper(invoice_no), upper(stock_code), upper(product_description), quantity, invoice_date,
         unit_price, upper(customer_id), upper(country)
HAVING count(*) > 1
"""

LAYER_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cleaned) AS cleaned_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM analytics) AS analytics_rows
"""

REVENUE_TOTALS_SQL = WAREHOUSE_CTES + f"""
SELECT {_money('sum(completed_revenue)')} AS total_completed_revenue,
       {_money('sum(cancelled_value)')} AS total_cancelled_value,
       {_money('sum(adjustment_value)')} AS total_adjustment_value,
       {_money('sum(net_revenue)')} AS total_net_revenue
FROM analytics
"""

MEASURE_CHECK_SQL = WAREHOUSE_CTES + """
SELECT CAST(count(*) FILTER (
    WHERE transaction_value <> CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,4))
) AS BIGINT) AS incorrect_rows FROM analytics
"""

DESCRIPTION_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT min(stock_code) AS stock_code,
       CAST(count(DISTINCT upper(product_description)) AS BIGINT) AS description_count
FROM analytics WHERE stock_code IS NOT NULL
GROUP BY upper(stock_code)
HAVING count(DISTINCT upper(product_description)) > 1
ORDER BY description_count DESC, upper(min(stock_code)) ASC
LIMIT 20
"""

REVENUE_BY_STATUS_SQL = WAREHOUSE_CTES + f"""
SELECT transaction_status, CAST(count(*) AS BIGINT) AS total_rows,
       {_money('sum(transaction_value)')} AS transaction_value,
       {_money('sum(completed_revenue)')} AS completed_revenue,
       {_money('sum(cancelled_value)')} AS cancelled_value,
       {_money('sum(adjustment_value)')} AS adjustment_value,
       {_money('sum(net_revenue)')} AS net_revenue
FROM analytics GROUP BY 1
"""

FLAG_TOTALS_SQL = WAREHOUSE_CTES + """
SELECT CAST(sum(is_completed) AS BIGINT) AS completed_rows,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled_rows,
       CAST(sum(is_adjustment) AS BIGINT) AS adjustment_rows,
       CAST(sum(is_review) AS BIGINT) AS review_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM analytics
"""

CUSTOMER_COVERAGE_SQL = WAREHOUSE_CTES + """
SELECT has_customer_id, CAST(count(*) AS BIGINT) AS total_rows FROM analytics GROUP BY 1
"""

DIMENSION_CHECKS_SQL = WAREHOUSE_CTES + """
SELECT 'dim_product' AS dimension, CAST(count(*) AS BIGINT) AS dim_rows,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS distinct_values FROM dim_product
UNION ALL
SELECT 'dim_customer', (SELECT CAST(count(*) AS BIGINT) FROM dim_customer),
       CAST(count(DISTINCT upper(customer_id)) AS BIGINT) FROM analytics
UNION ALL
SELECT 'dim_country', (SELECT CAST(count(*) AS BIGINT) FROM dim_country),
       CAST(count(DISTINCT upper(country)) AS BIGINT) FROM analytics
"""

UNMATCHED_KEYS_SQL = WAREHOUSE_CTES + """
SELECT CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS missing_date_keys,
       CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS missing_product_keys,
       CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS missing_customer_keys,
       CAST(count(*) FILTER (WHERE country_key IS NULL) AS BIGINT) AS missing_country_keys
FROM lookup
"""

KEY_LOOKUP_SQL = WAREHOUSE_CTES + """
SELECT analytics_id, invoice_no, date_key, product_key, customer_key, country_key,
       quantity, unit_price, transaction_value
FROM lookup
"""

FACT_COUNT_CHECK_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN (SELECT count(*) FROM fact) = (SELECT count(*) FROM analytics)
            THEN 'PASS' ELSE 'FAIL' END AS fact_row_count_check
"""

_MEASURE_SUMS = ", ".join(
    _money(f"sum({m})") + f" AS {m}"
    for m in ("transaction_value", "completed_revenue", "cancelled_value", "adjustment_value", "net_revenue")
)

REVENUE_RECONCILIATION_SQL = WAREHOUSE_CTES + f"""
SELECT 'Analytics Layer' AS source_table, {_MEASURE_SUMS} FROM analytics
UNION ALL
SELECT 'Fact Sales' AS source_table, {_MEASURE_SUMS} FROM fact
"""

_KEY_RULES = """
SELECT '{t}' AS table_name, 'key_not_null' AS rule_name,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS violations FROM {src}
UNION ALL
SELECT '{t}', 'key_unique', CAST(count(*) - count(DISTINCT {k}) AS BIGINT) FROM {src}
"""
_NAME_RULE = """
UNION ALL
SELECT '{t}', 'name_unique', CAST(count(*) - count(DISTINCT upper({n})) AS BIGINT) FROM {t}
"""
_REF_RULE = """
UNION ALL
SELECT 'fact_sales', '{k}_exists',
       CAST(count(*) FILTER (WHERE {k} IS NULL OR {k} NOT IN (SELECT {k} FROM {d})) AS BIGINT)
FROM fact
"""
_LENGTH_RULE = """
UNION ALL
SELECT 'cleaned', '{c}_max_{n}', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM cleaned
"""

CONSTRAINT_CHECK_SQL = (
    WAREHOUSE_CTES
    + _KEY_RULES.format(t="dim_date", src="dim_date", k="date_key")
    + "UNION ALL"
    + _KEY_RULES.format(t="dim_product", src="dim_product", k="product_key")
    + _NAME_RULE.format(t="dim_product", n="stock_code")
    + "UNION ALL"
    + _KEY_RULES.format(t="dim_customer", src="dim_customer", k="customer_key")
    + _NAME_RULE.format(t="dim_customer", n="customer_id")
    + "UNION ALL"
    + _KEY_RULES.format(t="dim_country", src="dim_country", k="country_key")
    + _NAME_RULE.format(t="dim_country", n="country_name")
    + "UNION ALL"
    + _KEY_RULES.format(t="fact_sales", src="fact", k="sales_key")
    + _REF_RULE.format(k="date_key", d="dim_date")
    + _REF_RULE.format(k="product_key", d="dim_product")
    + _REF_RULE.format(k="customer_key", d="dim_customer")
    + _REF_RULE.format(k="country_key", d="dim_country")
    + _LENGTH_RULE.format(c="invoice_no", n=20)
    + _LENGTH_RULE.format(c="stock_code", n=30)
    + _LENGTH_RULE.format(c="product_description", n=255)
    + _LENGTH_RULE.format(c="customer_id", n=20)
    + _LENGTH_RULE.format(c="country", n=100)
)

COUNTRY_MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + f"""
SELECT k.country_name, d.calendar_year, d.calendar_month,
       {_money('sum(f.completed_revenue)')} AS completed_revenue,
       {_money('sum(f.net_revenue)')} AS net_revenue,
       CAST(count(DISTINCT upper(f.invoice_no)) AS BIGINT) AS invoices
FROM fact f JOIN dim_country k USING (country_key) JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = WAREHOUSE_CTES + f"""
SELECT c.customer_id, d.calendar_year, d.calendar_month,
       CAST(count(DISTINCT upper(f.invoice_no)) FILTER (WHERE f.is_completed = 1) AS BIGINT) AS completed_invoices,
       CAST(coalesce(sum(f.quantity) FILTER (WHERE f.is_completed = 1), 0) AS BIGINT) AS units_sold,
       {_money('sum(f.net_revenue)')} AS net_revenue
FROM fact f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
WHERE f.has_customer_id = 1
GROUP BY 1, 2, 3
"""

QUALITY_FLAGS_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT sales_year, sales_month, data_quality_flag, CAST(count(*) AS BIGINT) AS total_rows
FROM analytics GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_SALES_SQL = WAREHOUSE_CTES + f"""
SELECT sales_day_name, sales_hour, CAST(dayofweek(invoice_date) + 1 AS TINYINT) AS day_of_week,
       CAST(count(*) AS BIGINT) AS completed_lines,
       {_money('sum(completed_revenue)')} AS completed_revenue
FROM analytics
WHERE transaction_status = 'Completed' AND invoice_date IS NOT NULL
GROUP BY 1, 2, 3
"""

INVOICE_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT min(invoice_no) AS invoice_no, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(transaction_value) AS DECIMAL(38,4)) AS transaction_value,
       CAST(sum(net_revenue) AS DECIMAL(38,4)) AS net_revenue,
       min(invoice_date) AS first_invoice_date,
       CAST(count(DISTINCT upper(customer_id)) AS BIGINT) AS customer_count,
       CASE WHEN count(DISTINCT transaction_status) = 1 THEN min(transaction_status)
            ELSE 'Mixed' END AS invoice_status
FROM analytics WHERE invoice_no IS NOT NULL
GROUP BY upper(invoice_no)
"""

PRODUCT_CANCELLATION_RATES_SQL = WAREHOUSE_CTES + """
SELECT stock_code, completed_units, cancelled_units, cancelled_value,
       CASE WHEN completed_units + cancelled_units = 0 THEN NULL
            ELSE CAST(cancelled_units AS DOUBLE) / CAST(completed_units + cancelled_units AS DOUBLE)
       END AS cancellation_share
FROM (
    SELECT min(stock_code) AS stock_code,
           CAST(coalesce(sum(quantity) FILTER (WHERE transaction_status = 'Completed'), 0) AS BIGINT) AS completed_units,
           CAST(coalesce(sum(abs(quantity)) FILTER (WHERE transaction_status = 'Cancelled'), 0) AS BIGINT) AS cancelled_units,
           CAST(sum(cancelled_value) AS DECIMAL(38,4)) AS cancelled_value
    FROM analytics WHERE stock_code IS NOT NULL
    GROUP BY upper(stock_code)
)
"""

DATA_QUALITY_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT min(country) AS country, data_quality_flag, CAST(count(*) AS BIGINT) AS total_rows
FROM cleaned GROUP BY upper(country), data_quality_flag
"""

PREVIEW_LINES_SQL = """
SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country
FROM invoice_lines ORDER BY line_id LIMIT 10
"""

TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count FROM invoice_lines
"""

SCHEMA_PROFILE_SQL = """
SELECT * FROM (VALUES
    (1, 'line_id', 'bigint'), (2, 'invoice_no', 'string'), (3, 'stock_code', 'string'),
    (4, 'description', 'string'), (5, 'quantity', 'int'), (6, 'invoice_date', 'timestamp_ntz'),
    (7, 'unit_price', 'decimal(12,4)'), (8, 'customer_id', 'string'), (9, 'country', 'string'),
    (10, 'imported_at', 'timestamp'), (11, 'source_file', 'string')
) AS t(ordinal, column_name, data_type)
"""

_MISSING_ROW = """
SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing_count,
       {pct} AS missing_percentage
FROM invoice_lines
"""


def _missing_row(column: str, text: bool) -> str:
    cond = f"{column} IS NULL OR {column} = ''" if text else f"{column} IS NULL"
    pct = _half_even(f"count(*) FILTER (WHERE {cond})", "count(*)")
    return _MISSING_ROW.format(c=column, cond=cond, pct=pct)


MISSING_PROFILE_SQL = " UNION ALL ".join(
    _missing_row(c, c in ("invoice_no", "stock_code", "description", "customer_id", "country"))
    for c in (
        "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
        "customer_id", "country",
    )
)

BLANK_PROFILE_SQL = """
SELECT CAST(count(*) FILTER (WHERE NULLIF(trim(customer_id, ' '), '') IS NULL) AS BIGINT) AS missing_customer_id,
       CAST(count(*) FILTER (WHERE NULLIF(trim(description, ' '), '') IS NULL) AS BIGINT) AS missing_description
FROM invoice_lines
"""

DUPLICATE_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       {_half_even('sum(n - 1)', 'sum(n)')} AS duplicate_percentage
FROM (SELECT count(*) AS n FROM raw
      GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price,
               customer_id, country)
"""

DUPLICATE_ROWS_SQL = WAREHOUSE_CTES + """
SELECT i.line_id, i.invoice_no, i.stock_code, i.description, i.quantity, i.invoice_date,
       i.unit_price, i.customer_id, i.country, g.group_size
FROM (SELECT line_id, CAST(count(*) OVER (PARTITION BY invoice_no, stock_code, description,
             quantity, invoice_date, unit_price, customer_id, country) AS BIGINT) AS group_size
      FROM raw) g
JOIN invoice_lines i USING (line_id)
WHERE g.group_size > 1
"""

NUMERIC_ANOMALIES_SQL = """
SELECT 'negative_quantity' AS check_name, CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS row_count FROM invoice_lines
UNION ALL SELECT 'zero_quantity', CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'negative_unit_price', CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'zero_unit_price', CAST(count(*) FILTER (WHERE unit_price = 0) AS BIGINT) FROM invoice_lines
"""

CANCELLATION_PROFILE_SQL = """
SELECT CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancelled_rows,
       CAST(count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS cancelled_invoices
FROM invoice_lines
"""

DATE_RANGE_SQL = """
SELECT min(invoice_date) AS earliest_transaction, max(invoice_date) AS latest_transaction
FROM invoice_lines
"""

CARDINALITY_PROFILE_SQL = WAREHOUSE_CTES + """
SELECT 'unique_invoices' AS metric, CAST(count(DISTINCT invoice_no) AS BIGINT) AS unique_count FROM raw
UNION ALL SELECT 'unique_products', CAST(count(DISTINCT stock_code) AS BIGINT) FROM raw
UNION ALL SELECT 'unique_customers', CAST(count(DISTINCT customer_id) AS BIGINT) FROM raw
UNION ALL SELECT 'unique_countries', CAST(count(DISTINCT country) AS BIGINT) FROM raw
"""

AUDIT_HISTORY_SQL = """
SELECT audit_id, pipeline_step, source_rows, output_rows, rows_removed, executed_at,
       CAST(row_number() OVER (ORDER BY executed_at DESC, audit_id DESC) AS BIGINT) AS recency_rank
FROM audit_entries
"""

STANDARDIZE_RAW_LINES_SQL = """
WITH t AS (
    SELECT *, trim(customer_id, E' \\t') AS cid FROM invoice_lines
), n AS (
    SELECT *, CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+(\\.[0-9]*)?')
                   THEN TRY_CAST(cid AS DECIMAL(38,6)) END AS d
    FROM t
)
SELECT line_id, NULLIF(invoice_no, '') AS invoice_no, NULLIF(stock_code, '') AS stock_code,
       NULLIF(description, '') AS description, quantity, invoice_date, unit_price,
       CASE WHEN d = floor(d) THEN TRY_CAST(d AS BIGINT) END AS customer_id,
       NULLIF(country, '') AS country
FROM n
"""

SALES_KPIS_SQL = WAREHOUSE_CTES + f"""
SELECT {_money('sum(completed_revenue)')} AS total_completed_revenue,
       {_money('sum(net_revenue)')} AS total_net_revenue,
       CAST(count(DISTINCT upper(invoice_no)) FILTER (WHERE is_completed = 1) AS BIGINT) AS completed_invoices,
       CAST(sum(quantity) FILTER (WHERE is_completed = 1) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT customer_key) FILTER (WHERE has_customer_id = 1) AS BIGINT) AS identified_customers
FROM fact
"""

_MONTHLY = """
monthly AS (
    SELECT d.calendar_year, d.calendar_month, d.month_name,
           sum(f.completed_revenue) AS completed_revenue, sum(f.cancelled_value) AS cancelled_value,
           sum(f.net_revenue) AS net_revenue
    FROM fact f JOIN dim_date d USING (date_key)
    GROUP BY 1, 2, 3
)
"""

MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + ", " + _MONTHLY + f"""
SELECT calendar_year, calendar_month, month_name,
       {_money('completed_revenue')} AS completed_revenue,
       {_money('cancelled_value')} AS cancelled_value,
       {_money('net_revenue')} AS net_revenue
FROM monthly
"""

MONTHLY_GROWTH_SQL = WAREHOUSE_CTES + ", " + _MONTHLY + f"""
, with_previous AS (
    SELECT *, lag(net_revenue) OVER (ORDER BY calendar_year, calendar_month) AS prev FROM monthly
)
SELECT calendar_year, calendar_month, month_name,
       {_money('net_revenue')} AS total_net_revenue,
       {_money('prev')} AS previous_month_revenue,
       CASE WHEN prev = 0 THEN NULL
            ELSE CAST(round(CAST((net_revenue - prev) * 100 AS DECIMAL(38,10)) / prev, 2) AS DOUBLE)
       END AS growth_percentage
FROM with_previous
"""

COUNTRY_PERFORMANCE_SQL = WAREHOUSE_CTES + f"""
SELECT k.country_name, {_money('sum(f.net_revenue)')} AS total_net_revenue,
       CAST(count(DISTINCT upper(f.invoice_no)) AS BIGINT) AS total_invoices,
       CAST(count(DISTINCT f.customer_key) FILTER (WHERE f.has_customer_id = 1) AS BIGINT) AS identified_customers
FROM fact f JOIN dim_country k USING (country_key)
GROUP BY 1
"""

TOP_PRODUCTS_SQL = WAREHOUSE_CTES + f"""
SELECT s.product_key, p.stock_code, p.product_description, s.completed_revenue, s.units_sold
FROM (
    SELECT product_key, {_money('sum(completed_revenue)')} AS completed_revenue,
           CAST(sum(quantity) AS BIGINT) AS units_sold
    FROM fact WHERE is_completed = 1 GROUP BY 1
) s JOIN dim_product p USING (product_key)
ORDER BY s.completed_revenue DESC NULLS LAST, s.product_key
LIMIT 10
"""

PRODUCT_REVENUE_SQL = WAREHOUSE_CTES + f"""
SELECT p.stock_code, p.product_description,
       CAST(sum(CASE WHEN f.is_completed = 1 THEN f.quantity ELSE 0 END) AS BIGINT) AS units_sold,
       {_money('sum(f.completed_revenue)')} AS revenue
FROM fact f JOIN dim_product p USING (product_key)
GROUP BY f.product_key, p.stock_code, p.product_description
ORDER BY revenue DESC NULLS LAST, p.stock_code
LIMIT 20
"""

CANCELLATION_RATE_SQL = WAREHOUSE_CTES + f"""
SELECT total_invoices, cancelled_invoices,
       {_half_up('cancelled_invoices', 'total_invoices')} AS cancellation_rate
FROM (
    SELECT CAST(count(DISTINCT upper(invoice_no)) AS BIGINT) AS total_invoices,
           CAST(count(DISTINCT upper(invoice_no)) FILTER (WHERE is_cancelled = 1) AS BIGINT) AS cancelled_invoices
    FROM fact
)
"""

TOP_CUSTOMERS_SQL = WAREHOUSE_CTES + f"""
SELECT c.customer_id, {_money('sum(f.net_revenue)')} AS net_revenue
FROM fact f JOIN dim_customer c USING (customer_key)
GROUP BY c.customer_id
ORDER BY net_revenue DESC NULLS LAST, c.customer_id
LIMIT 10
"""

_ADJUSTMENT_LINES = """
adjustment_lines AS (
    SELECT * FROM cleaned
    WHERE quantity < 0 AND invoice_no IS NOT NULL AND upper(substr(invoice_no, 1, 1)) <> 'C'
)
"""

ADJUSTMENT_COUNT_SQL = WAREHOUSE_CTES + ", " + _ADJUSTMENT_LINES + """
SELECT CAST(count(*) AS BIGINT) AS negative_non_cancelled FROM adjustment_lines
"""

ADJUSTMENT_ROWS_SQL = WAREHOUSE_CTES + ", " + _ADJUSTMENT_LINES + """
SELECT cleaned_id, invoice_no, stock_code, product_description, quantity, unit_price,
       customer_id, country
FROM adjustment_lines
"""

ADJUSTMENT_REASONS_SQL = WAREHOUSE_CTES + ", " + _ADJUSTMENT_LINES + """
SELECT min(product_description) AS product_description, CAST(count(*) AS BIGINT) AS row_count
FROM adjustment_lines
GROUP BY upper(product_description)
ORDER BY row_count DESC, upper(min(product_description)) ASC NULLS FIRST
LIMIT 50
"""

ADJUSTMENT_CUSTOMERS_SQL = WAREHOUSE_CTES + ", " + _ADJUSTMENT_LINES + """
SELECT CASE WHEN customer_id IS NULL THEN 'Missing Customer' ELSE 'Identified Customer' END
           AS customer_status,
       CAST(count(*) AS BIGINT) AS row_count
FROM adjustment_lines GROUP BY 1
"""

_RFM = """
rfm AS (
    SELECT c.customer_id, max(CAST(f.invoice_datetime AS DATE)) AS last_purchase_date,
           CAST(date_diff('day', max(CAST(f.invoice_datetime AS DATE)),
                (SELECT max(CAST(invoice_datetime AS DATE)) FROM fact)) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT upper(f.invoice_no)) AS BIGINT) AS frequency,
           CAST(sum(f.completed_revenue) AS DECIMAL(38,4)) AS monetary
    FROM fact f JOIN dim_customer c USING (customer_key)
    WHERE f.has_customer_id = 1 AND f.is_completed = 1
    GROUP BY c.customer_id
)
"""

CUSTOMER_RFM_SQL = WAREHOUSE_CTES + ", " + _RFM + "SELECT * FROM rfm"

RFM_SEGMENTS_SQL = WAREHOUSE_CTES + ", " + _RFM + """
, scored AS (
    SELECT customer_id,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
    FROM rfm
)
SELECT customer_id, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM scored
"""

CUSTOMER_COHORTS_SQL = WAREHOUSE_CTES + """
, active AS (
    SELECT DISTINCT f.customer_key, d.calendar_year * 12 + d.calendar_month AS m
    FROM fact f JOIN dim_date d USING (date_key)
    WHERE f.has_customer_id = 1 AND f.is_completed = 1
), cohorts AS (
    SELECT customer_key, min(m) AS c FROM active GROUP BY 1
)
SELECT CAST((c - 1) // 12 AS SMALLINT) AS cohort_year, CAST((c - 1) % 12 + 1 AS TINYINT) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS active_customers
FROM active JOIN cohorts USING (customer_key)
GROUP BY c, m - c
"""

_BASKET_ITEMS = """
basket_items AS (
    SELECT DISTINCT upper(invoice_no) AS basket, product_key
    FROM fact
    WHERE is_completed = 1 AND product_key <> 1 AND invoice_no IS NOT NULL
)
"""

PRODUCT_PAIRS_SQL = WAREHOUSE_CTES + ", " + _BASKET_ITEMS + """
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
       pa.stock_code AS stock_code_a, pb.stock_code AS stock_code_b,
       CAST(count(*) AS BIGINT) AS invoice_count
FROM basket_items a
JOIN basket_items b ON a.basket = b.basket AND a.product_key < b.product_key
JOIN dim_product pa ON pa.product_key = a.product_key
JOIN dim_product pb ON pb.product_key = b.product_key
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 10
"""

FREQUENT_ITEMSETS_SQL = WAREHOUSE_CTES + ", " + _BASKET_ITEMS + """
, n AS (SELECT count(DISTINCT basket) AS baskets FROM basket_items)
, singles AS (
    SELECT [product_key] AS items, count(*) AS c FROM basket_items GROUP BY product_key
), frequent AS (
    SELECT items[1] AS k FROM singles, n WHERE c >= 0.01 * n.baskets
), fi AS (
    SELECT * FROM basket_items WHERE product_key IN (SELECT k FROM frequent)
), doubles AS (
    SELECT [a.product_key, b.product_key] AS items, count(*) AS c
    FROM fi a JOIN fi b ON a.basket = b.basket AND a.product_key < b.product_key
    GROUP BY a.product_key, b.product_key
), triples AS (
    SELECT [a.product_key, b.product_key, c.product_key] AS items, count(*) AS c
    FROM fi a JOIN fi b ON a.basket = b.basket AND a.product_key < b.product_key
    JOIN fi c ON c.basket = a.basket AND b.product_key < c.product_key
    GROUP BY a.product_key, b.product_key, c.product_key
), all_sets AS (
    SELECT * FROM singles UNION ALL SELECT * FROM doubles UNION ALL SELECT * FROM triples
)
SELECT CAST(items AS INTEGER[]) AS items, CAST(len(items) AS INTEGER) AS item_count,
       CAST(c AS BIGINT) AS basket_count, CAST(c AS DOUBLE) / n.baskets AS support
FROM all_sets, n
WHERE c >= 0.01 * n.baskets
"""

PROFILE_RAW_LINES_SQL = WAREHOUSE_CTES + """
, groups AS (
    SELECT invoice_no, description, customer_id, quantity, unit_price, count(*) AS n FROM raw
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
)
SELECT * FROM (VALUES
    ('Total rows', (SELECT CAST(count(*) AS BIGINT) FROM raw)),
    ('Total columns', CAST(8 AS BIGINT)),
    ('Exact duplicate rows', (SELECT CAST(sum(n - 1) AS BIGINT) FROM groups)),
    ('Missing customer IDs', (SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM raw)),
    ('Missing descriptions', (SELECT CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM raw)),
    ('Negative quantities', (SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM raw)),
    ('Zero quantities', (SELECT CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) FROM raw)),
    ('Negative unit prices', (SELECT CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT) FROM raw)),
    ('Zero unit prices', (SELECT CAST(count(*) FILTER (WHERE unit_price = 0) AS BIGINT) FROM raw)),
    ('Cancelled transaction rows',
        (SELECT CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) FROM raw)),
    ('Unique invoices', (SELECT CAST(count(DISTINCT invoice_no) AS BIGINT) FROM raw)),
    ('Unique products', (SELECT CAST(count(DISTINCT stock_code) AS BIGINT) FROM raw)),
    ('Unique customers', (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM raw)),
    ('Unique countries', (SELECT CAST(count(DISTINCT country) AS BIGINT) FROM raw))
) AS t(metric, value)
"""

LINE_SURROGATE_KEYS_SQL = """
SELECT line_id,
       CAST(row_number() OVER (ORDER BY invoice_date ASC NULLS FIRST, line_id) AS BIGINT) AS line_key
FROM invoice_lines
"""

CANCELLATION_MATCHES_SQL = WAREHOUSE_CTES + """
, lines AS (
    SELECT analytics_id AS id, upper(customer_id) AS cu, upper(stock_code) AS pr, invoice_date AS moment,
           transaction_status = 'Cancelled' AS cancels, abs(quantity) AS units
    FROM analytics
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
      AND (transaction_status = 'Completed' AND quantity > 0 OR transaction_status = 'Cancelled' AND quantity < 0)
), sums AS (
    SELECT *, coalesce(sum(units) FILTER (WHERE NOT cancels) OVER w, 0) AS sold,
           coalesce(sum(units) FILTER (WHERE cancels) OVER w, 0) AS cancelled
    FROM lines WINDOW w AS (PARTITION BY cu, pr ORDER BY moment, cancels, id)
), lows AS (
    SELECT *, cancelled + least(0, min(sold - cancelled) OVER (PARTITION BY cu, pr ORDER BY moment, cancels, id)) AS taken FROM sums
), numbered AS (
    SELECT *, coalesce(lag(taken) OVER (PARTITION BY cu, pr ORDER BY moment, cancels, id), 0) AS taken_before FROM lows
), matched AS (
    SELECT c.id AS cid, s.id AS sid, least(c.taken, s.sold) - greatest(c.taken_before, s.sold - s.units) AS units
    FROM numbered c JOIN numbered s ON c.cancels AND NOT s.cancels AND c.cu = s.cu AND c.pr = s.pr
        AND c.taken > s.sold - s.units AND s.sold > c.taken_before AND c.taken > c.taken_before
    UNION ALL
    SELECT id, NULL, units - (taken - taken_before) FROM numbered WHERE cancels AND units > taken - taken_before
)
SELECT c.analytics_id AS cancel_analytics_id, c.invoice_no AS cancel_invoice_no, c.stock_code,
       c.customer_id, c.quantity AS cancel_quantity, c.invoice_date AS cancel_invoice_date,
       s.analytics_id AS sale_analytics_id, s.invoice_no AS sale_invoice_no,
       s.invoice_date AS sale_invoice_date, s.quantity AS sale_quantity,
       CAST(coalesce(m.units, greatest(-c.quantity, 0)) AS BIGINT) AS units,
       date_diff('minute', s.invoice_date, c.invoice_date) / 60.0 AS hours_after_sale
FROM analytics c
LEFT JOIN matched m ON m.cid = c.analytics_id
LEFT JOIN analytics s ON s.analytics_id = m.sid
WHERE c.transaction_status = 'Cancelled'
"""

INVOICE_REVERSALS_SQL = WAREHOUSE_CTES + """
, sales AS (
    SELECT upper(invoice_no) AS inv, upper(stock_code) AS code, invoice_no, quantity, invoice_date
    FROM analytics WHERE transaction_status = 'Completed' AND invoice_no IS NOT NULL
), invoices AS (
    SELECT inv, min(invoice_no) AS invoice_no, sum(quantity) AS sold, min(invoice_date) AS first_sale
    FROM sales GROUP BY inv
), credits AS (
    SELECT upper(NULLIF(trim(invoice_no, ' '), '')) AS inv, upper(NULLIF(trim(stock_code, ' '), '')) AS code,
           credited_at, units
    FROM (SELECT DISTINCT ON (credit_line_id) * FROM credit_notes) WHERE units > 0
), per_code AS (
    SELECT s.inv, s.code, least(s.sold, sum(c.units)) AS cancelled
    FROM (SELECT inv, code, sum(quantity) AS sold FROM sales GROUP BY inv, code) s
    JOIN invoices i USING (inv)
    JOIN credits c ON c.inv = s.inv AND c.code = s.code
        AND (c.credited_at IS NULL OR i.first_sale IS NULL OR c.credited_at >= i.first_sale)
    GROUP BY s.inv, s.code, s.sold
)
SELECT invoice_no, CAST(sold AS BIGINT) AS sold_units,
       CAST(coalesce(sum(cancelled), 0) AS BIGINT) AS cancelled_units,
       CAST(coalesce(sum(cancelled), 0) AS DOUBLE) / CAST(sold AS DOUBLE) AS cancelled_share
FROM invoices LEFT JOIN per_code USING (inv) GROUP BY inv, invoice_no, sold
"""

CREDIT_NOTE_DELAYS_SQL = WAREHOUSE_CTES + """
, sales AS (
    SELECT upper(invoice_no) AS inv, upper(stock_code) AS code,
           min(invoice_date) OVER (PARTITION BY upper(invoice_no)) AS first_sale
    FROM analytics WHERE transaction_status = 'Completed' AND invoice_no IS NOT NULL
), credits AS (
    SELECT upper(NULLIF(trim(invoice_no, ' '), '')) AS inv, upper(NULLIF(trim(stock_code, ' '), '')) AS code, credited_at
    FROM (SELECT DISTINCT ON (credit_line_id) * FROM credit_notes) WHERE units > 0
), delays AS (
    SELECT code, date_diff('day', CAST(first_sale AS DATE), CAST(credited_at AS DATE)) AS days
    FROM credits JOIN (SELECT DISTINCT * FROM sales) USING (inv, code) WHERE credited_at >= first_sale
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY days) AS place, count(*) OVER (PARTITION BY code) AS n FROM delays
)
SELECT (SELECT min(a.stock_code) FROM analytics a WHERE upper(a.stock_code) = placed.code) AS stock_code,
       count(*) AS credits,
       CAST(min(days) FILTER (WHERE place * 100 >= n * 50) AS INTEGER) AS median_days,
       CAST(min(days) FILTER (WHERE place * 100 >= n * 90) AS INTEGER) AS p90_days
FROM placed GROUP BY code
"""

# Exact counts, which the estimates come close to.
DISTINCT_COUNTS_BY_SPAN_SQL = WAREHOUSE_CTES + """
, dated AS (
    SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM analytics WHERE invoice_date IS NOT NULL
), months AS (SELECT DISTINCT month FROM dated
), spans AS (SELECT f.month AS first_month, l.month AS last_month FROM months f JOIN months l ON f.month <= l.month
), counts AS (
    SELECT first_month, last_month, count(DISTINCT upper(invoice_no)) AS invoices, count(DISTINCT upper(stock_code)) AS products,
           count(DISTINCT upper(customer_id)) AS customers, count(DISTINCT upper(country)) AS countries
    FROM spans JOIN dated ON month BETWEEN first_month AND last_month GROUP BY ALL
)
SELECT metric, first_month, last_month, n
FROM counts UNPIVOT (n FOR metric IN (invoices, products, customers, countries))
"""

PRODUCT_DESCRIPTION_HISTORY_SQL = WAREHOUSE_CTES + """
, named AS (
    SELECT *, upper(stock_code) AS code, upper(product_description) AS folded FROM analytics
    WHERE stock_code IS NOT NULL AND product_description IS NOT NULL AND invoice_date IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN folded = lag(folded) OVER w THEN 0 ELSE 1 END AS starts
    FROM named WINDOW w AS (PARTITION BY code ORDER BY invoice_date, analytics_id)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY code ORDER BY invoice_date, analytics_id) AS period FROM marked
)
SELECT (SELECT min(n.stock_code) FROM named n WHERE n.code = numbered.code) AS stock_code,
       CAST(period AS BIGINT) AS period, min(product_description) AS product_description,
       min(invoice_date) AS first_seen, max(invoice_date) AS last_seen, count(*) AS line_count
FROM numbered GROUP BY code, period
"""

REVENUE_RESTATEMENTS_SQL = WAREHOUSE_CTES + """
, added AS (
    SELECT sales_year, sales_month,
           CAST(year(imported_at AT TIME ZONE 'UTC') AS SMALLINT) AS load_year,
           CAST(month(imported_at AT TIME ZONE 'UTC') AS TINYINT) AS load_month,
           count(*) AS lines_added, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,4)) AS net_revenue_added
    FROM analytics JOIN invoice_lines ON line_id = analytics_id
    WHERE analytics.invoice_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(net_revenue_added) OVER (
    PARTITION BY sales_year, sales_month ORDER BY load_year, load_month) AS DECIMAL(38,4)) AS net_revenue_known
FROM added
"""

REVENUE_CHANGE_DRIVERS_SQL = WAREHOUSE_CTES + """
, months AS (
    SELECT y, m, row_number() OVER (ORDER BY y, m) AS i
    FROM (SELECT DISTINCT sales_year AS y, sales_month AS m FROM analytics WHERE invoice_date IS NOT NULL)
),
lines AS (
    SELECT i, CASE WHEN has_customer_id = 1 THEN customer_key END AS c, coalesce(f.net_revenue, 0) AS net
    FROM fact f JOIN months ON y = year(invoice_datetime) AND m = month(invoice_datetime)
),
both_months AS (
    SELECT months.i, c, sum(CASE WHEN lines.i = months.i THEN net ELSE -net END) AS change,
           bool_or(lines.i = months.i) AS here, bool_or(lines.i < months.i) AS before
    FROM months JOIN lines ON lines.i IN (months.i, months.i - 1) WHERE months.i > 1 GROUP BY ALL
),
first_months AS (SELECT c, min(i) AS first FROM lines GROUP BY c)
SELECT y AS calendar_year, m AS calendar_month,
       CASE WHEN b.c IS NULL THEN 'Unidentified' WHEN here AND before THEN 'Continuing' WHEN before THEN 'Lapsed'
            WHEN first = b.i THEN 'New' ELSE 'Returning' END AS driver,
       count(b.c) AS customers, CAST(sum(change) AS DECIMAL(38,4)) AS revenue_change
FROM both_months b JOIN months USING (i) LEFT JOIN first_months ON first_months.c = b.c
GROUP BY ALL
"""

UNUSUAL_QUANTITIES_SQL = WAREHOUSE_CTES + """
, completed AS (SELECT * FROM analytics WHERE transaction_status = 'Completed'),
usual AS (
    SELECT upper(stock_code) AS product, quantile_disc(quantity, 0.5) AS usual_quantity
    FROM completed WHERE stock_code IS NOT NULL GROUP BY 1
),
months AS (SELECT sales_year AS y, sales_month AS m, sum(completed_revenue) AS total FROM completed WHERE invoice_date IS NOT NULL GROUP BY ALL)
SELECT analytics_id, invoice_no, stock_code, quantity, usual_quantity, completed_revenue,
       CAST(completed_revenue AS DOUBLE) / CAST(total AS DOUBLE) AS month_share
FROM completed JOIN usual ON upper(stock_code) = product LEFT JOIN months ON sales_year = y AND sales_month = m
WHERE quantity >= 100 * CAST(usual_quantity AS BIGINT)
"""

REPAIR_INVOICE_GAPS_SQL = WAREHOUSE_CTES + """
, agreed AS (
    SELECT upper(invoice_no) AS inv,
           CASE WHEN count(DISTINCT invoice_date) = 1 THEN min(invoice_date) END AS d,
           CASE WHEN count(DISTINCT upper(customer_id)) = 1 THEN min(customer_id) END AS cu,
           CASE WHEN count(DISTINCT upper(country)) = 1 THEN min(country) END AS co
    FROM cleaned WHERE invoice_no IS NOT NULL GROUP BY 1
), repaired AS (
    SELECT cleaned_id, source_staging_id, invoice_no, stock_code, product_description, quantity,
           coalesce(invoice_date, d) AS invoice_date, unit_price, coalesce(customer_id, cu) AS customer_id,
           coalesce(country, co) AS country, transaction_status,
           CAST((invoice_date IS NULL AND d IS NOT NULL) AS INT) + CAST((customer_id IS NULL AND cu IS NOT NULL) AS INT)
           + CAST((country IS NULL AND co IS NOT NULL) AS INT) AS filled_columns
    FROM cleaned LEFT JOIN agreed ON upper(invoice_no) = inv
)
SELECT cleaned_id, source_staging_id, invoice_no, stock_code, product_description, quantity, invoice_date,
       unit_price, customer_id, country, transaction_status,
       CASE WHEN invoice_no IS NULL THEN 'Missing Invoice Number'
            WHEN stock_code IS NULL THEN 'Missing Stock Code'
            WHEN product_description IS NULL THEN 'Missing Description'
            WHEN customer_id IS NULL THEN 'Missing Customer ID'
            WHEN country IS NULL THEN 'Missing Country'
            WHEN unit_price < 0 THEN 'Negative Unit Price'
            WHEN unit_price = 0 THEN 'Zero Unit Price'
            WHEN quantity = 0 THEN 'Zero Quantity'
            ELSE 'Valid' END AS data_quality_flag,
       filled_columns
FROM repaired
"""

# The fact with keys issued batch by batch: lines loaded before 2023-10-01 (UTC) first,
# then one batch for each load day.
STAR_LOAD_SQL = WAREHOUSE_CTES + """
, batched AS (
    SELECT a.*, CASE WHEN l.imported_at < '2023-10-01 00:00+00' THEN DATE '2023-09-30'
                     ELSE CAST(l.imported_at AS DATE) END AS batch
    FROM analytics a JOIN invoice_lines l ON l.line_id = a.analytics_id
),
products AS (
    SELECT f, row_number() OVER (ORDER BY batch, f) + 1 AS k
    FROM (SELECT upper(stock_code) AS f, min(batch) AS batch FROM batched GROUP BY 1)
    WHERE f <> 'UNKNOWN'
),
customers AS (
    SELECT f, row_number() OVER (ORDER BY batch, f) + 1 AS k
    FROM (SELECT upper(customer_id) AS f, min(batch) AS batch FROM batched GROUP BY 1)
    WHERE f <> 'UNKNOWN'
),
countries AS (
    SELECT f, row_number() OVER (ORDER BY batch, f) + 1 AS k
    FROM (SELECT upper(country) AS f, min(batch) AS batch FROM batched GROUP BY 1)
    WHERE f <> 'UNKNOWN'
)
SELECT fact.* REPLACE (
    CAST(coalesce(p.k, 1) AS INTEGER) AS product_key,
    CAST(coalesce(c.k, 1) AS INTEGER) AS customer_key,
    CAST(coalesce(n.k, 1) AS INTEGER) AS country_key)
FROM fact JOIN analytics a ON a.analytics_id = fact.sales_key
LEFT JOIN products p ON p.f = upper(a.stock_code)
LEFT JOIN customers c ON c.f = upper(a.customer_id)
LEFT JOIN countries n ON n.f = upper(a.country)
"""


def _figures(report: str, item: str, query: str, measures: str) -> str:
    """The figures of a report in long form."""
    names = measures.split()
    listed = ", ".join(f"'{name}'" for name in names)
    values = ", ".join(f"CAST({name} AS DECIMAL(38,2))" for name in names)
    return f"SELECT '{report}' AS report, {item} AS item, unnest([{listed}]) AS measure, unnest([{values}]) AS value FROM ({query})"


SALES_REPORTS_SQL = " UNION ALL ".join(
    [
        _figures(
            "sales_kpis", "'all'", SALES_KPIS_SQL,
            "total_completed_revenue total_net_revenue completed_invoices units_sold identified_customers",
        ),
        _figures(
            "monthly_growth", "printf('%04d-%02d', calendar_year, calendar_month)", MONTHLY_GROWTH_SQL,
            "total_net_revenue previous_month_revenue growth_percentage",
        ),
        _figures("country_performance", "country_name", COUNTRY_PERFORMANCE_SQL, "total_net_revenue total_invoices identified_customers"),
        _figures("top_products", "stock_code", TOP_PRODUCTS_SQL, "completed_revenue units_sold"),
        _figures("cancellation_rate", "'all'", CANCELLATION_RATE_SQL, "total_invoices cancelled_invoices cancellation_rate"),
        _figures("top_customers", "customer_id", TOP_CUSTOMERS_SQL, "net_revenue"),
    ]
)
