"""Reference SQL (DuckDB dialect) over the source tables, used by tests to verify the streaming jobs' final results."""

from salesloom.loads.sql import LOAD_ALL_CTES
from salesloom.quality.sql import LINE_FIELDS, OUTER_WHITE_SPACE, VALIDATED_SHEET
from salesloom.reports.sql import COUNTED_BUDGET, COUNTED_SALES

STREAM_INBOX_INGEST = f"{LOAD_ALL_CTES} SELECT {LINE_FIELDS}, source_file FROM added"

STREAM_CLEAN_SALES = f"""
SELECT row_no, transaction_id, sku_code, customer_code, coalesce(reason, 'clean') AS outcome
FROM {VALIDATED_SHEET}"""

STREAM_QUALITY_COUNTERS = f"""
SELECT invoice_date, count(*) AS row_count, count(*) FILTER (units < 0) AS return_rows,
    count(*) FILTER (regexp_matches(raw_sku, {OUTER_WHITE_SPACE})) AS padded_skus,
    count(*) FILTER (raw_sku <> upper(raw_sku)) AS lower_case_skus,
    count(*) - count(brand) AS unknown_skus, count(*) - count(channel) AS unknown_customers
FROM {VALIDATED_SHEET} LEFT JOIN product_master USING (sku_code) LEFT JOIN customer_master USING (customer_code)
GROUP BY ALL"""

STREAM_BUDGET_TRACKING = f"""
SELECT *, (net_sales_eur - budget_eur) / nullif(budget_eur, 0) AS var_vs_budget_pct
FROM (SELECT brand_name, month_key, count(*) AS line_count, sum(units)::BIGINT AS units, sum(net) AS net_sales_eur
    FROM {COUNTED_SALES} GROUP BY ALL)
LEFT JOIN (SELECT brand_name, month_key, sum(budget) AS budget_eur FROM {COUNTED_BUDGET} GROUP BY ALL)
    USING (brand_name, month_key)"""
