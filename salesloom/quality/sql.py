"""The quality queries stated in plain SQL (DuckDB dialect) over the source tables. Tests compare the two."""

from salesloom.reports.sql import NET
from salesloom.schemas import LINE_NUMBERS
from salesloom.sources.dataset import SHEET_EXPORTS

OUTER_WHITE_SPACE = r"'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'"
MONTH_KEY = "(year(invoice_date) * 100 + month(invoice_date))"
LINE_FIELDS = """transaction_id, invoice_date, month_key, sku_code, customer_code, units,
    gross_sales_eur, discount_eur, rebate_eur"""


def normalise_code_sql(code: str) -> str:
    return f"upper(regexp_replace({code}, {OUTER_WHITE_SPACE}, '', 'g'))"


def validate_sales_sql(rows: str, same_line: str = "transaction_id") -> str:
    """``rows`` with repaired codes, a month key and the reason for rejecting each, if any."""
    return f"""(
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY {same_line} ORDER BY row_no) > 1 THEN 'duplicate transaction_id'
        WHEN (sku_code IN (SELECT sku_code FROM product_master)) IS NOT TRUE THEN 'sku not in dim_product'
        WHEN (customer_code IN (SELECT customer_code FROM customer_master)) IS NOT TRUE
            THEN 'customer not in dim_customer'
        WHEN invoice_date IS NULL THEN 'null invoice_date' END AS reason
    FROM (
        SELECT * REPLACE ({normalise_code_sql("sku_code")} AS sku_code, {normalise_code_sql("customer_code")} AS customer_code),
            sku_code AS raw_sku, {MONTH_KEY} AS month_key, {NET} AS net
        FROM {rows}))"""


VALIDATED_SHEET = validate_sales_sql("sales_raw")

TABLE_INVENTORY = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count FROM {table}"""
    for table in SHEET_EXPORTS
)

PROFILE_NULLS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
        AS data_type,
    (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON * INTO NAME column_name VALUE filled)
JOIN (DESCRIBE {table}) USING (column_name)"""
    for table in ("sales_raw", "budget_sheet", "forecast_sheet", "market_sheet")
)

PROFILE_NUMERIC = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(value) AS value_count, avg(value) AS mean,
    stddev_samp(value) AS std_dev, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT {column}::DOUBLE AS value FROM sales_raw)"""
    for column in LINE_NUMBERS
)

SORTED_NUMBERS_BY_MONTH = "\nUNION ALL\n".join(
    f"""SELECT '{column}', {MONTH_KEY}, list({column}::DOUBLE ORDER BY {column})
FROM sales_raw WHERE {column} IS NOT NULL GROUP BY ALL""" for column in LINE_NUMBERS
)

PROFILE_DUPLICATE_IDS = """
SELECT transaction_id, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    count(DISTINCT row(invoice_date, sku_code, customer_code, units, gross_sales_eur, discount_eur, rebate_eur))
        AS variant_count,
    count(DISTINCT invoice_date) AS date_count
FROM sales_raw WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

PROFILE_CODE_LENGTHS = """
SELECT column_name, length(code)::INT AS code_length, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code_length)::INT AS frequency_rank
FROM sales_raw UNPIVOT (code FOR column_name IN (sku_code, customer_code)) GROUP BY column_name, code_length"""

PROFILE_ORPHAN_CODES = "\nUNION ALL\n".join(
    f"""SELECT '{code}' AS column_name, raw_code, count(*) AS row_count,
    regexp_matches(raw_code, {OUTER_WHITE_SPACE}) IS TRUE AS is_padded,
    (raw_code <> upper(raw_code)) IS TRUE AS is_lower_case,
    ({normalise_code_sql("raw_code")} IN (SELECT {code} FROM {master})) IS TRUE AS is_repairable
FROM (SELECT {code} AS raw_code FROM sales_raw ANTI JOIN {master} USING ({code})) GROUP BY raw_code"""
    for code, master in (
        ("sku_code", "product_master"),
        ("customer_code", "customer_master"),
    )
)

PROFILE_DATES = f"""
SELECT month_key, count(row_no) AS row_count, count(DISTINCT invoice_date)::INT AS day_count,
    min(invoice_date) AS min_date, max(invoice_date) AS max_date, is_closed
FROM (SELECT *, {MONTH_KEY} AS month_key FROM sales_raw) FULL JOIN calendar_months USING (month_key)
GROUP BY ALL"""

PROFILE_HISTORY_SHEET = f"""
SELECT count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
    row_count - distinct_ids AS surplus_rows, count(*) FILTER (units < 0) AS return_rows,
    count(*) FILTER (regexp_matches(sku_code, {OUTER_WHITE_SPACE})) AS padded_skus,
    count(*) FILTER (sku_code <> upper(sku_code)) AS lower_case_skus,
    count(*) FILTER (brand IS NULL) AS unknown_sku_rows,
    count(*) FILTER (channel IS NULL) AS unknown_customer_rows,
    min(invoice_date) AS min_date, max(invoice_date) AS max_date, count(DISTINCT {MONTH_KEY}) AS month_count
FROM sales_raw LEFT JOIN product_master USING (sku_code) LEFT JOIN customer_master USING (customer_code)"""

CLEAN_SALES_LINES = (
    f"SELECT row_no, {LINE_FIELDS} FROM {VALIDATED_SHEET} WHERE reason IS NULL"
)

QUARANTINE_SALES_LINES = f"SELECT row_no, {LINE_FIELDS}, reason FROM {VALIDATED_SHEET} WHERE reason IS NOT NULL"

QUARANTINE_SUMMARY = f"""
SELECT reason, month_key, count(*) AS rejected_rows, coalesce(sum(net), 0) AS net_sales_eur,
    (sum(count(*)) OVER (PARTITION BY reason))::BIGINT AS reason_rows
FROM {VALIDATED_SHEET} WHERE reason IS NOT NULL GROUP BY reason, month_key"""

SHEET_TO_WAREHOUSE_BRIDGE = f"""
WITH credits AS (
    SELECT net, a.brand AS by_sheet, b.brand AS by_warehouse
    FROM {VALIDATED_SHEET} s LEFT JOIN product_master a ON a.sku_code = upper(raw_sku)
    LEFT JOIN product_master b ON b.sku_code = if(reason IS NULL, s.sku_code, NULL))
SELECT brand_name, coalesce(sum(sheet), 0) AS sheet_net_eur,
    coalesce(sum(warehouse) FILTER (by_sheet IS DISTINCT FROM by_warehouse), 0) AS recovered_net_eur,
    coalesce(sum(sheet) FILTER (by_sheet IS DISTINCT FROM by_warehouse), 0) AS removed_net_eur,
    coalesce(sum(warehouse), 0) AS warehouse_net_eur
FROM (SELECT *, by_sheet AS brand_name, net AS sheet FROM credits
    UNION ALL BY NAME SELECT *, by_warehouse AS brand_name, net AS warehouse FROM credits)
WHERE brand_name IS NOT NULL GROUP BY ALL"""


def _build_violations_sql(
    table: str,
    rows: str,
    key: list[str],
    lengths: dict[str, int],
    parents: dict[str, tuple],
) -> str:
    def folded(column: str) -> str:
        return f"lower(strip_accents({column}::VARCHAR))"

    complete_key = " AND ".join(f"{column} IS NOT NULL" for column in key)
    too_long = " OR ".join(
        f"length({column}) > {limit}" for column, limit in lengths.items()
    )
    rules = {
        "not null": f"(SELECT count(*) FROM {rows}) - count(*) FROM {rows} WHERE COLUMNS(*) IS NOT NULL",
        "length": f"count(*) FROM {rows} WHERE {too_long}",
        "primary key": (
            f"count(*) - count(DISTINCT row({', '.join(map(folded, key))})) FROM {rows} WHERE {complete_key}"
        ),
    }
    for rule, (column, master, master_key) in parents.items():
        known = f"SELECT {folded(master_key)} FROM {master}"
        rules[rule] = (
            f"count({column}) FROM {rows} WHERE {folded(column)} NOT IN ({known})"
        )
    return "\nUNION ALL\n".join(
        f"SELECT '{table}', '{rule}', {count}" for rule, count in rules.items()
    )


_MONTH_FK = {"month": ("month_key", "calendar_months", "month_key")}
_SKU_FK = {"sku": ("sku_code", "product_master", "sku_code")}
_TERRITORY_FK = {"territory": ("territory_code", "territory_master", "territory_code")}
_SALES_VIOLATIONS = _build_violations_sql(
    "fact_sales",
    f"(SELECT *, {MONTH_KEY} AS month_key FROM sales_raw)",
    ["transaction_id"],
    {"transaction_id": 12, "sku_code": 10, "customer_code": 6},
    {
        **_MONTH_FK,
        **_SKU_FK,
        "customer": ("customer_code", "customer_master", "customer_code"),
    },
)
_PLAN_VIOLATIONS = _build_violations_sql(
    "fact_plan",
    "(FROM budget_sheet UNION ALL FROM forecast_sheet)",
    ["version", "month_key", "sku_code", "territory_code"],
    {"version": 20, "sku_code": 10, "territory_code": 5},
    {
        "version": ("version", "plan_versions", "version_name"),
        **_MONTH_FK,
        **_SKU_FK,
        **_TERRITORY_FK,
    },
)
_MARKET_VIOLATIONS = _build_violations_sql(
    "fact_market",
    "market_sheet",
    ["month_key", "brand", "territory_code"],
    {"brand": 30, "territory_code": 5},
    {**_MONTH_FK, "brand": ("brand", "product_master", "brand"), **_TERRITORY_FK},
)
CONSTRAINT_VIOLATIONS = f"""
SELECT * FROM ({_SALES_VIOLATIONS} UNION ALL {_PLAN_VIOLATIONS} UNION ALL {_MARKET_VIOLATIONS})
    violations(table_name, rule_name, violating_rows)"""


def _build_checks_sql(rows: str, more_checks: str = "") -> str:
    return f"""
WITH counts AS (
    SELECT count(*) AS "rows", count(*) - count(DISTINCT upper(transaction_id)) AS "repeated or missing ids",
        count(*) FILTER ((upper(sku_code) IN (SELECT upper(sku_code) FROM product_master)) IS NOT TRUE)
            AS "unknown SKUs",
        count(*) FILTER (
            (upper(customer_code) IN (SELECT upper(customer_code) FROM customer_master)) IS NOT TRUE)
            AS "unknown customers",
        count(*) FILTER (sku_code <> upper(sku_code)) AS "SKUs not in upper case",
        count(*) FILTER (sku_code LIKE ' %' OR sku_code LIKE '% ') AS "SKUs with outer spaces",
        count(*) FILTER (units < 0) AS "returns",
        count(*) FILTER ({MONTH_KEY} > (SELECT max(month_key) FROM calendar_months WHERE is_closed = 'Y'))
            AS "rows after the last closed month",
        count(*) FILTER (invoice_date IS NULL) AS "missing dates",
        count(*) FILTER (({MONTH_KEY} IN (SELECT month_key FROM calendar_months)) IS NOT TRUE)
            AS "rows outside the calendar"{more_checks}
    FROM {rows}),
checks AS (
    SELECT check_no::INT AS check_no, names[check_no] AS check_name, counted[check_no] AS check_value,
        CASE WHEN check_no IN (1, 7, 11) THEN 'INFO' WHEN check_value = 0 THEN 'OK' ELSE 'CHECK' END AS status
    FROM (SELECT json_keys(to_json(counts)) AS names, list_value(*COLUMNS(*)) AS counted FROM counts),
        generate_series(1, len(counted)) numbers(check_no))
SELECT *, (count(*) FILTER (status = 'CHECK') OVER ())::INT AS failed_checks,
    if(failed_checks = 0, 'PASS', 'FAIL') AS verdict
FROM checks"""


VALIDATE_RAW_SALES = _build_checks_sql("sales_raw")

_QUARANTINE_CHECK = (
    f', (SELECT count(*) FROM ({QUARANTINE_SALES_LINES})) AS "rows in quarantine"'
)
WAREHOUSE_QUALITY_CHECKS = f"""
SELECT * EXCLUDE (failed_checks) FROM ({_build_checks_sql(f"({CLEAN_SALES_LINES})", _QUARANTINE_CHECK)})"""

RECONCILE_HISTORY_LOAD = "\nUNION ALL\n".join(
    f"""SELECT '{metric}' AS metric, coalesce(sum({value}), 0)::DECIMAL(38, 2) AS source_value,
    coalesce(sum({value}) FILTER (reason IS NOT NULL), 0)::DECIMAL(38, 2) AS quarantined_value,
    coalesce(sum({value}) FILTER (reason IS NULL), 0)::DECIMAL(38, 2) AS stored_value,
    source_value - quarantined_value - stored_value AS difference, difference = 0 AS is_match
FROM {VALIDATED_SHEET}"""
    for metric, value in (("rows", "1"), ("units", "units"), ("net_sales_eur", "net"))
)
