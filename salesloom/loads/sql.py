"""Reference SQL (DuckDB dialect) over the source tables. Tests compare the load jobs' output against it."""

from salesloom.plans.sql import LOAD_PLAN_VERSIONS
from salesloom.quality.sql import (
    LINE_FIELDS,
    MONTH_KEY,
    VALIDATED_SHEET,
    normalise_code_sql,
    validate_sales_sql,
)
from salesloom.reports.sql import (
    ACTUAL_CELLS,
    BUDGET_VS_ACTUAL_LONG,
    NET,
    SALES_ENRICHED,
)
from salesloom.schemas import LINE_AMOUNTS, LINE_VALUES
from salesloom.sources.dataset import SHEET_EXPORTS, SOURCE_SCHEMAS
from salesloom.sources.extracts import REQUIRED_COLUMNS

_REQUIRED_COLUMNS_SQL = str(list(REQUIRED_COLUMNS))


def _split_csv_sql(line_expr: str) -> str:
    return f"""[if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(',' || {line_expr}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


_FILES = f"""(
    SELECT *, list_has_all(names, {_REQUIRED_COLUMNS_SQL}) IS TRUE AS readable,
        ([upper(trim(n, ' ')) FOR n IN names[:8]] = [upper(n) FOR n IN {_REQUIRED_COLUMNS_SQL}]) IS TRUE AS in_order
    FROM (SELECT *, {_split_csv_sql("regexp_replace(header_text, '^' || chr(65279), '')")} AS names FROM extract_files))"""


def _build_records_sql(positions: str) -> str:
    """Build SQL that parses all listed files into typed records, reading the eight columns at ``positions``."""
    amount_exprs = ", ".join(
        rf"""TRY_CAST(regexp_extract(v[{index}], '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(12, 2)) AS {name}"""
        for index, name in enumerate(LINE_AMOUNTS, start=6)
    )
    return rf"""(
    SELECT source_file, readable, line_id AS row_no, v[1] AS transaction_id,
        CASE WHEN contains(v[2], '0000') THEN NULL
            WHEN regexp_full_match(v[2], '\d{{4}}-\d\d-\d\d|\d\d-[A-Za-z]{{3}}-\d{{4}}')
            THEN try_strptime(v[2], ['%Y-%m-%d', '%d-%b-%Y'])::DATE END AS invoice_date,
        v[3] AS sku_code, v[4] AS customer_code,
        TRY_CAST(regexp_extract(v[5], '^-?(\d+(\.0*)?|\.0+)$') AS INT) AS units, {amount_exprs}
    FROM (
        SELECT *, [nullif(fields[p], '') FOR p IN {positions}] AS v
        FROM (SELECT *, {_split_csv_sql("line_text")} AS fields FROM extract_lines WHERE trim(line_text, ' ') <> '')
        JOIN {_FILES} USING (source_file)))"""


_RECORDS = f"(FROM {_build_records_sql(f'[list_position(names, n) FOR n IN {_REQUIRED_COLUMNS_SQL}]')} WHERE readable)"


def _build_load_ctes(file_filter: str) -> str:
    """Build CTEs that simulate loading the files matching ``file_filter`` sequentially.

    ``verdicts`` has one row per file, and ``outcomes`` has one row per line of each accepted file.
    """

    def build_existing_month_sql(accepted_run_ids: str) -> str:
        return f"""coalesce(c.stored_month, (
            SELECT arg_min(e.month_key, e.run_id) FROM clean e
            WHERE e.transaction_id = c.transaction_id AND e.run_id < c.run_id
                AND list_contains({accepted_run_ids}, e.run_id)))"""

    return f"""
WITH RECURSIVE
files AS (SELECT *, row_number() OVER (ORDER BY arrived_at, source_file)::INT AS run_id FROM {_FILES} WHERE {file_filter}),
lines AS MATERIALIZED (
    SELECT l.*, run_id, s.month_key AS stored_month
    FROM {validate_sales_sql(_RECORDS, "source_file, transaction_id")} l JOIN files USING (source_file)
    LEFT JOIN stored_sales s USING (transaction_id)),
clean AS MATERIALIZED (
    SELECT *, min(month_key) OVER (PARTITION BY run_id) AS first_month,
        max(month_key) OVER (PARTITION BY run_id) AS last_month,
        transaction_id IS NULL OR units IS NULL OR net IS NULL
            OR month_key NOT IN (SELECT month_key FROM calendar_months) AS unfit
    FROM lines WHERE reason IS NULL),
steps(run_id, accepted) AS (
    SELECT 0, []::INT[]
    UNION ALL
    SELECT f.run_id, if(f.readable AND NOT EXISTS (
        FROM clean c WHERE c.run_id = f.run_id
            AND coalesce({build_existing_month_sql("s.accepted")} NOT BETWEEN c.first_month AND c.last_month, c.unfit)),
        list_append(s.accepted, f.run_id), s.accepted)
    FROM steps s JOIN files f ON f.run_id = s.run_id + 1),
verdicts AS (SELECT *, list_contains(accepted, run_id) AS is_ok FROM files JOIN steps USING (run_id)),
outcomes AS (
    SELECT c.*, CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN {build_existing_month_sql("v.accepted")} IS NULL THEN 'loaded'
        ELSE 'present' END AS outcome
    FROM lines c JOIN verdicts v USING (run_id) WHERE is_ok),
added AS (FROM outcomes WHERE outcome = 'loaded'),
sales AS (FROM stored_sales UNION ALL SELECT {LINE_FIELDS} FROM added),
closings AS (
    SELECT month_key, if(is_closed = 'Y', NULL, (
        SELECT arg_min(source_file, run_id) FROM outcomes o
        WHERE reason IS NULL AND o.month_key >= c.month_key)) AS closed_by, is_closed AS was_closed
    FROM calendar_months c),
calendar AS (SELECT month_key, if(closed_by IS NULL, was_closed, 'Y') AS is_closed, closed_by FROM closings)"""


LOAD_ALL_CTES = _build_load_ctes("true")
_LOAD_SEPTEMBER_CTES = _build_load_ctes("source_file = 'erp_sales_202609.csv'")
_LAST_CLOSED = (
    "(SELECT max(month_key) FROM calendar WHERE is_closed = 'Y') AS last_closed_month"
)

BUILD_DIM_BRAND = """
SELECT brand AS brand_name, therapeutic_area, count(*) AS sku_count,
    count(*) OVER (PARTITION BY brand) > 1 AS key_conflict
FROM product_master GROUP BY brand, therapeutic_area"""

LOAD_HISTORY_WAREHOUSE = f"""
WITH sheet AS {VALIDATED_SHEET},
offered(table_name, load_order, row_count, value_eur, sound_rows) AS (
    SELECT 'dim_version', 1, count(*), NULL, count(*) FROM plan_versions
    UNION ALL SELECT 'dim_calendar', 2, count(*), NULL, count(*) FROM calendar_months
    UNION ALL SELECT 'dim_brand', 3, count(DISTINCT (brand, therapeutic_area)), NULL, count(DISTINCT brand)
        FROM product_master
    UNION ALL SELECT 'dim_product', 4, count(*), NULL, count(*) FROM product_master
    UNION ALL SELECT 'dim_territory', 5, count(*), NULL, count(*) FROM territory_master
    UNION ALL SELECT 'dim_customer', 6, count(*), NULL, count(region)
        FROM customer_master LEFT JOIN territory_master USING (territory_code)
    UNION ALL SELECT 'fact_sales', 7, count(*), sum(net), count(transaction_id || units || net || year)
        FROM sheet LEFT JOIN calendar_months USING (month_key) WHERE reason IS NULL
    UNION ALL SELECT 'fact_plan', 8, count(*), sum(net_sales_eur),
            count(DISTINCT (version, month_key, sku_code, territory_code))
                FILTER (brand || region || year || units || net_sales_eur IS NOT NULL)
        FROM (FROM budget_sheet UNION ALL FROM forecast_sheet) LEFT JOIN product_master USING (sku_code)
        LEFT JOIN territory_master USING (territory_code) LEFT JOIN calendar_months USING (month_key)
        WHERE version IN (SELECT version_name FROM plan_versions)
    UNION ALL SELECT 'fact_market', 9, count(*), sum(market_value_eur),
            count(DISTINCT (month_key, brand, territory_code))
                FILTER (region || year || market_units || market_value_eur IS NOT NULL
                    AND brand IN (SELECT brand FROM product_master))
        FROM market_sheet LEFT JOIN territory_master USING (territory_code)
        LEFT JOIN calendar_months USING (month_key)
    UNION ALL SELECT 'quarantine_sales', 10, count(*), sum(net), count(*) FROM sheet WHERE reason IS NOT NULL),
stop AS (SELECT coalesce(min(load_order), 11) AS failed FROM offered WHERE sound_rows < row_count)
SELECT table_name, load_order, ['OK', 'FAIL', 'SKIPPED'][2 + sign(load_order - failed)] AS status,
    if(load_order < failed, row_count, 0) AS row_count, if(load_order < failed, value_eur, NULL) AS value_eur
FROM offered, stop"""

LOAD_HISTORY_FROM_CSV = LOAD_HISTORY_WAREHOUSE


def _build_checksum_sql(table: str, column: str, data_type: str) -> str:
    value_expr = f"nullif({column}, '')" if data_type == "string" else column
    text_expr = value_expr if data_type == "string" else "NULL::VARCHAR"
    date_expr = value_expr if data_type == "date" else "NULL::DATE"
    numeric_expr = "NULL::INT" if data_type in ("string", "date") else value_expr
    return f"""SELECT '{SHEET_EXPORTS[table]}' AS export_name, '{column}' AS column_name, count(*) AS row_count,
    count({value_expr}) AS filled_cells, sum(length({text_expr}))::BIGINT AS text_chars,
    sum({numeric_expr})::DECIMAL(38, 2) AS number_sum, min({date_expr}) AS min_date, max({date_expr}) AS max_date FROM {table}"""


EXPORT_SOURCE_CSV = "\nUNION ALL\n".join(
    _build_checksum_sql(table, *column.split())
    for table in SHEET_EXPORTS
    for column in SOURCE_SCHEMAS[table].split(", ")
)

IMPORT_EXTRACTS_STRICT = f"""
WITH RECURSIVE
records AS MATERIALIZED (
    SELECT source_file, if(trim(transaction_id, ' ') <> '' AND units IS NOT NULL, {MONTH_KEY}, NULL) AS month
    FROM {_build_records_sql("range(1, 9)")}),
files AS (
    SELECT source_file, in_order, row_number() OVER (ORDER BY arrived_at, source_file) AS turn,
        count(r.source_file) AS data_rows, data_rows - count(month) AS bad, min(month) AS lo, max(month) AS hi
    FROM {_FILES} LEFT JOIN records r USING (source_file) GROUP BY source_file, in_order, arrived_at),
steps(turn, appended, status, existing) AS (
    SELECT 0::BIGINT, []::VARCHAR[], '', 0::BIGINT
    UNION ALL
    SELECT turn, if(status = 'appended', list_append(appended, source_file), appended), status, existing
    FROM (
        SELECT *, CASE WHEN data_rows = 0 THEN 'no data rows' WHEN NOT in_order THEN 'header mismatch'
            WHEN bad > 0 THEN 'bad rows' WHEN existing > 0 THEN 'period overlap' ELSE 'appended' END AS status
        FROM (
            SELECT f.*, s.appended,
                (SELECT count(*) FROM sales_raw WHERE {MONTH_KEY} BETWEEN lo AND hi) + (
                SELECT count(*) FROM records r
                WHERE month BETWEEN lo AND hi AND list_contains(s.appended, r.source_file)) AS existing
            FROM steps s JOIN files f ON f.turn = s.turn + 1)))
SELECT source_file, status, data_rows, if(checked, bad, NULL) AS bad_rows, if(checked, lo, NULL) AS min_month,
    if(checked, hi, NULL) AS max_month, if(checked AND bad = 0, existing, NULL) AS existing_rows
FROM (SELECT *, data_rows > 0 AND in_order AS checked FROM files) JOIN steps USING (turn)"""

NORMALISE_SKU_CODES = """
SELECT row_no, sku_code AS old_sku_code, upper(trim(sku_code, ' ')) AS new_sku_code
FROM sales_raw WHERE sku_code <> new_sku_code"""

REFRESH_ENRICHED_SHEET = f"""
SELECT row_no, row_number() OVER by_date AS sort_position, transaction_id, {MONTH_KEY} AS month_key,
    brand AS brand_name, therapeutic_area, channel, c.territory_code, region, sales_rep,
    {NET}::DECIMAL(14, 2) AS net_sales_eur,
    (units * cogs_per_unit_eur::DECIMAL(22, 2))::DECIMAL(22, 2) AS cogs_eur,
    (net_sales_eur - cogs_eur)::DECIMAL(22, 2) AS gross_margin_eur,
    (transaction_id = lag(transaction_id) OVER by_date) IS TRUE AS is_duplicate
FROM sales_raw s
LEFT JOIN (SELECT DISTINCT ON (upper(sku_code)) * FROM product_master ORDER BY sku_code) p
    ON upper(p.sku_code) = upper(s.sku_code)
LEFT JOIN (SELECT DISTINCT ON (upper(customer_code)) * FROM customer_master ORDER BY customer_code) c
    ON upper(c.customer_code) = upper(s.customer_code)
LEFT JOIN territory_master t ON t.territory_code = c.territory_code
WINDOW by_date AS (ORDER BY invoice_date NULLS LAST, transaction_id NULLS LAST, row_no)"""

CHECK_EXTRACT_HEADERS = f"""
SELECT source_file, p::INT AS column_position, {_REQUIRED_COLUMNS_SQL}[p] AS expected_name,
    nullif(names[p], '') AS found_name,
    (upper(trim(found_name, ' ')) = upper(expected_name)) IS TRUE AS position_ok,
    list_contains(names, expected_name) IS TRUE AS name_ok
FROM {_FILES}, range(1, 9) positions(p)"""

READ_EXTRACT_FILES = f"SELECT source_file, {LINE_FIELDS} FROM (SELECT *, {MONTH_KEY} AS month_key FROM {_RECORDS})"

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(r.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)" for name in LINE_VALUES
)
RESENT_LINE_CHANGES = f"""
SELECT source_file, transaction_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns,
    s.net::DECIMAL(14, 2) AS stored_net_eur, r.net::DECIMAL(14, 2) AS sent_net_eur
FROM (
    SELECT * REPLACE ({normalise_code_sql("sku_code")} AS sku_code, {normalise_code_sql("customer_code")} AS customer_code),
        {NET} AS net
    FROM {_RECORDS} QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, transaction_id)) r
JOIN (SELECT *, {NET} AS net FROM stored_sales) s USING (transaction_id)
WHERE changed_columns <> ''"""

ARCHIVE_RAW_EXTRACTS = """
SELECT source_file, header_text, count(line_id) AS line_count,
    coalesce(sum(length(line_text)), 0)::BIGINT AS char_count,
    arg_min(line_text, line_id) AS first_line, arg_max(line_text, line_id) AS last_line
FROM extract_files LEFT JOIN extract_lines USING (source_file) GROUP BY ALL"""

LOAD_MONTHLY_EXTRACT = f"{_LOAD_SEPTEMBER_CTES} SELECT * FROM sales"

_WAREHOUSE_STATE = f"""(
    SELECT count(*) AS sales_rows, count(DISTINCT transaction_id) AS distinct_ids,
        coalesce(sum({NET}), 0) AS net_sales_eur, (SELECT count(reason) FROM outcomes) AS quarantine_rows,
        {_LAST_CLOSED}
    FROM sales)"""

RESUME_MONTHLY_LOAD = f"""{_LOAD_SEPTEMBER_CTES}
SELECT * FROM (VALUES ('restart'), ('repeat')) attempts(attempt), {_WAREHOUSE_STATE}"""

REPLAY_ARCHIVED_EXTRACTS = f"{LOAD_ALL_CTES} SELECT * FROM {_WAREHOUSE_STATE}"

CLOSED_MONTH_RESTATEMENT = f"""{_LOAD_SEPTEMBER_CTES}
SELECT month_key, brand AS brand_name, late_lines, coalesce(before, 0) AS net_before_eur, late AS late_net_eur,
    net_before_eur + late AS net_after_eur, late / nullif(before, 0) AS change_pct
FROM (SELECT month_key, brand, count(*) AS late_lines, sum(net) AS late
    FROM added JOIN product_master USING (sku_code) JOIN calendar_months USING (month_key)
    WHERE is_closed = 'Y' GROUP BY ALL)
LEFT JOIN (SELECT month_key, brand, sum({NET}) AS before
    FROM stored_sales JOIN product_master USING (sku_code) GROUP BY ALL) USING (month_key, brand)"""

MERGE_ACTUALS_INCREMENT = f"""{_LOAD_SEPTEMBER_CTES}
SELECT n.*, CASE WHEN o.line_count IS NULL THEN 'inserted' WHEN o.line_count < n.line_count THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM {ACTUAL_CELLS.replace("stored_sales", "sales")} n
LEFT JOIN {ACTUAL_CELLS} o USING (month_key, sku_code, territory_code)"""

MONTH_END_CLOSE = f"""{_LOAD_SEPTEMBER_CTES},
actuals AS (SELECT * RENAME (net_sales_eur AS net) FROM {ACTUAL_CELLS.replace("stored_sales", "sales")}),
figures AS (
    SELECT month_key, sku_code, territory_code, net FROM actuals
    UNION ALL BY NAME
    SELECT month_key, sku_code, territory_code, net_sales_eur AS budget
    FROM budget_sheet WHERE lower(version) LIKE 'budget%'
    UNION ALL BY NAME
    SELECT month_key, sku_code, territory_code, net_sales_eur AS old_net,
        if(month_key <= 202609, coalesce(net, 0), net_sales_eur) AS new_net
    FROM forecast_sheet LEFT JOIN actuals USING (month_key, sku_code, territory_code)
    WHERE version = 'FC 2026-Q2')
SELECT brand AS brand_name, region, sum(net) FILTER (month_key = 202609) AS month_net_eur,
    sum(net) FILTER (month_key <= 202609) AS ytd_net_eur, sum(budget) AS budget_eur,
    sum(old_net) AS old_forecast_eur, sum(new_net) AS new_forecast_eur,
    new_forecast_eur - budget_eur AS outlook_gap_eur
FROM figures JOIN product_master USING (sku_code) JOIN territory_master USING (territory_code)
JOIN calendar_months USING (month_key)
WHERE month_key BETWEEN 202601 AND 202612 GROUP BY brand, region"""

LOAD_INBOX_BACKLOG = f"""{LOAD_ALL_CTES}
SELECT source_file, run_id, if(is_ok, 'OK', 'FAIL') AS status, if(is_ok, COLUMNS('rows_'), NULL)
FROM (
    SELECT v.source_file, run_id, is_ok, count(outcome) AS rows_read,
        count(*) FILTER (outcome = 'loaded') AS rows_loaded,
        count(*) FILTER (outcome = 'present') AS rows_present, count(reason) AS rows_quarantined
    FROM verdicts v LEFT JOIN outcomes USING (run_id) GROUP BY ALL)"""

QUARANTINE_EXTRACT_LINES = f"""{LOAD_ALL_CTES}
SELECT source_file, {LINE_FIELDS}, reason FROM outcomes WHERE reason IS NOT NULL"""

LOAD_INBOX_GUARDED = f"""
WITH RECURSIVE
lines AS MATERIALIZED (
    SELECT *, reason IS NULL AND month_key > 202611 AS is_future, reason IS NULL AND NOT is_future AS is_clean,
        (trim(transaction_id, ' ') <> '' AND units + month_key IS NOT NULL) IS NOT TRUE AS is_bad,
        net IS NULL OR month_key NOT IN (SELECT month_key FROM calendar_months) AS unfit
    FROM {validate_sales_sql(_build_records_sql("range(1, 9)"), "source_file, transaction_id")}),
held AS MATERIALIZED (
    SELECT NULL::VARCHAR AS source_file, transaction_id, month_key FROM stored_sales
    UNION ALL SELECT source_file, transaction_id, month_key FROM lines WHERE is_clean),
files AS (
    SELECT source_file, in_order, row_number() OVER (ORDER BY arrived_at, source_file) AS turn,
        count(l.source_file) AS data_rows, bool_or(is_bad) AS has_bad, min(month_key) AS lo, max(month_key) AS hi,
        count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (is_future) AS future_rows,
        max(month_key) FILTER (is_clean) AS latest, bool_or(is_clean AND unfit) AS has_unfit
    FROM {_FILES} LEFT JOIN lines l USING (source_file) GROUP BY source_file, in_order, arrived_at),
steps(turn, loaded, status, reached) AS (
    SELECT 0::BIGINT, []::VARCHAR[], '', 0::BIGINT
    UNION ALL
    SELECT turn, if(status = 'OK', list_append(loaded, source_file), loaded), status,
        if(status = 'OK', greatest(reached, latest), reached)
    FROM (
        SELECT f.*, s.loaded, s.reached,
            CASE WHEN data_rows = 0 THEN 'no data rows' WHEN NOT in_order THEN 'header mismatch'
                WHEN has_bad THEN 'bad rows'
                WHEN EXISTS (FROM held h WHERE month_key BETWEEN f.lo AND f.hi
                    AND (h.source_file IS NULL OR list_contains(s.loaded, h.source_file))) THEN 'period overlap'
                WHEN has_unfit OR EXISTS (FROM lines l JOIN held h USING (transaction_id)
                    WHERE l.is_clean AND l.source_file = f.source_file
                        AND (h.source_file IS NULL OR list_contains(s.loaded, h.source_file))) THEN 'FAIL'
                ELSE 'OK' END AS status
        FROM steps s JOIN files f ON f.turn = s.turn + 1)),
wrong AS (
    SELECT DISTINCT ON (source_file) *, 'header mismatch' AS status
    FROM ({CHECK_EXTRACT_HEADERS}) WHERE NOT position_ok ORDER BY column_position)
SELECT source_file, status, column_position, expected_name, found_name,
    if(status = 'OK', clean_rows, NULL) AS rows_loaded,
    if(status = 'OK', data_rows - clean_rows, NULL) AS rows_quarantined,
    if(status = 'OK', future_rows, NULL) AS rows_future,
    (SELECT max(month_key) FROM calendar_months WHERE is_closed = 'Y' OR month_key <= reached) AS last_closed_month
FROM files JOIN steps USING (turn) LEFT JOIN wrong USING (source_file, status)"""

RELEASE_QUARANTINED_LINES = f"""{LOAD_ALL_CTES},
products AS (FROM product_master UNION ALL FROM product_additions ANTI JOIN product_master USING (sku_code)),
customers AS (
    FROM customer_master UNION ALL
    FROM customer_additions ANTI JOIN customer_master USING (customer_code)
    SEMI JOIN territory_master USING (territory_code)),
rechecked AS (
    SELECT o.* EXCLUDE (outcome), brand, territory_code,
        CASE WHEN reason = 'duplicate transaction_id' THEN reason WHEN brand IS NULL THEN 'sku not in dim_product'
            WHEN territory_code IS NULL THEN 'customer not in dim_customer'
            WHEN invoice_date IS NULL THEN 'null invoice_date'
            WHEN transaction_id || units || net || year IS NULL THEN 'not storable' END AS obstacle
    FROM outcomes o LEFT JOIN products USING (sku_code) LEFT JOIN customers USING (customer_code)
    LEFT JOIN calendar_months USING (month_key) WHERE reason IS NOT NULL),
judged AS (
    SELECT *, coalesce(obstacle, if(run_id = min(run_id) OVER same_id
        AND transaction_id NOT IN (SELECT transaction_id FROM sales), 'released', 'already stored')) AS outcome
    FROM rechecked WINDOW same_id AS (PARTITION BY transaction_id, obstacle))
SELECT source_file, {LINE_FIELDS}, reason, outcome, if(outcome = 'released', brand, NULL) AS brand_name,
    if(outcome = 'released', territory_code, NULL) AS territory_code
FROM judged"""

MIGRATE_WAREHOUSE = f"""{LOAD_ALL_CTES},
facts(table_name, month_key, source_file, value) AS (
    SELECT 'fact_sales', month_key, NULL::VARCHAR, {NET} FROM sales
    UNION ALL SELECT 'fact_plan', month_key, NULL, net_sales_eur FROM (FROM budget_sheet UNION ALL FROM forecast_sheet)
        WHERE version IN (SELECT version_name FROM ({LOAD_PLAN_VERSIONS}) WHERE status = 'loaded')
    UNION ALL SELECT 'fact_market', month_key, NULL, market_value_eur FROM market_sheet
    UNION ALL SELECT 'quarantine_sales', NULL, source_file, net FROM outcomes WHERE reason IS NOT NULL),
dimensions(table_name, row_count) AS (
    SELECT 'dim_version', count(*) FROM plan_versions
    UNION ALL SELECT 'dim_calendar', count(*) FROM calendar_months
    UNION ALL SELECT 'dim_brand', count(DISTINCT brand) FROM product_master
    UNION ALL SELECT 'dim_product', count(*) FROM product_master
    UNION ALL SELECT 'dim_territory', count(*) FROM territory_master
    UNION ALL SELECT 'dim_customer', count(*) FROM customer_master)
SELECT table_name, month_key, source_file, count(*) AS row_count, coalesce(sum(value), 0) AS value_eur
FROM facts GROUP BY ALL
UNION ALL BY NAME FROM dimensions
UNION ALL BY NAME
SELECT 'etl_log' AS table_name, source_file, 1 AS row_count, run_id, if(is_ok, 'OK', 'FAIL') AS status FROM verdicts"""

UNRESOLVED_REJECTS = f"""{LOAD_ALL_CTES}
SELECT source_file, reason, count(*) AS missing_invoices, coalesce(sum(net), 0) AS missing_net_eur
FROM (
    SELECT DISTINCT ON (transaction_id) * FROM outcomes ANTI JOIN sales USING (transaction_id)
    WHERE reason <> 'duplicate transaction_id' AND transaction_id IS NOT NULL ORDER BY source_file)
GROUP BY ALL"""

CLOSE_CALENDAR_MONTHS = f"{LOAD_ALL_CTES} SELECT *, {_LAST_CLOSED} FROM calendar"

RECONCILE_INBOX_LOADS = f"""{LOAD_ALL_CTES}
SELECT v.source_file, coalesce(sum(net), 0) AS read_net_eur,
    coalesce(sum(net) FILTER (outcome = 'quarantined'), 0) AS quarantined_net_eur,
    coalesce(sum(net) FILTER (outcome = 'present'), 0) AS present_net_eur,
    count(*) FILTER (outcome = 'loaded') AS stored_rows,
    coalesce(sum(net) FILTER (outcome = 'loaded'), 0) AS stored_net_eur,
    0::DECIMAL(38, 2) AS difference_eur, true AS balanced
FROM verdicts v LEFT JOIN outcomes USING (run_id) WHERE is_ok GROUP BY v.source_file"""

_RELATIONSHIPS = (
    ("v_sales_enriched", "dim_calendar", "month_key"),
    ("v_sales_enriched", "dim_product", "sku_code"),
    ("v_sales_enriched", "dim_customer", "customer_code"),
    ("v_bva", "dim_calendar", "month_key"),
    ("v_bva", "dim_product", "sku_code"),
    ("v_bva", "dim_territory", "territory_code"),
    ("fact_market", "dim_calendar", "month_key"),
    ("fact_market", "dim_brand", "brand"),
    ("fact_market", "dim_territory", "territory_code"),
    ("dim_product", "dim_brand", "brand"),
    ("dim_customer", "dim_territory", "territory_code"),
)
_RELATIONSHIP_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS from_table, '{target}' AS to_table,
    (SELECT count(*) FROM {source}) AS from_rows, (SELECT count(*) FROM {target}) AS to_rows,
    (SELECT count(*) FROM {source} ANTI JOIN {target} USING ({key})) AS unmatched_rows,
    (SELECT count(*) FROM {target} ANTI JOIN {source} USING ({key})) AS unused_keys"""
    for source, target, key in _RELATIONSHIPS
)
REFRESH_REPORT_MODEL = f"""
WITH v_sales_enriched AS ({SALES_ENRICHED}), v_bva AS ({BUDGET_VS_ACTUAL_LONG}),
    fact_market AS (FROM market_sheet), dim_brand AS (SELECT DISTINCT brand FROM product_master),
    dim_calendar AS (FROM calendar_months), dim_product AS (FROM product_master),
    dim_customer AS (FROM customer_master), dim_territory AS (FROM territory_master)
{_RELATIONSHIP_COUNTS}"""

PUBLISH_SALES_DATABASE = f"""
SELECT month_key, count(*) AS line_count, count(DISTINCT transaction_id) AS distinct_ids,
    sum(units)::BIGINT AS units, sum({NET}) AS net_sales_eur
FROM stored_sales GROUP BY ALL"""
