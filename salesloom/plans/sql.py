"""The planning queries stated in plain SQL (DuckDB dialect) over the source tables. Tests compare the two."""

from salesloom.reports.sql import ACTUAL_CELLS, COUNTED_BUDGET, COUNTED_SALES, NET

_PLANS = """(
    SELECT 'budget' AS source_sheet, * RENAME (version AS version_name) FROM budget_sheet
    UNION ALL SELECT 'forecast', * FROM forecast_sheet)"""
_CELL = "month_key, sku_code, territory_code"
BRAND_MONTHS = f"""(
    SELECT brand AS brand_name, month_key, sum(units) AS units, sum({NET}) AS net
    FROM stored_sales JOIN product_master USING (sku_code) GROUP BY ALL)"""

STACK_ENRICHED_PLANS = f"""
SELECT p.*, brand AS brand_name, region
FROM {_PLANS} p LEFT JOIN product_master USING (sku_code) LEFT JOIN territory_master USING (territory_code)"""

PLAN_KEY_AUDIT = f"""
SELECT version_name, sum(copies)::BIGINT AS row_count, count(*) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows, count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM (SELECT version_name, {_CELL}, count(*) AS copies, count(DISTINCT row(units, net_sales_eur)) AS variants
    FROM {_PLANS} GROUP BY ALL)
GROUP BY version_name"""

LOAD_PLAN_VERSIONS = f"""
SELECT version_name,
    CASE WHEN plan_year IS NULL THEN 'unregistered' WHEN bad_rows > 0 THEN 'bad rows'
        WHEN surplus_rows > 0 THEN 'repeated keys' ELSE 'loaded' END AS status,
    rows_offered, bad_rows, surplus_rows, if(status = 'loaded', rows_offered, 0) AS rows_stored,
    if(status = 'loaded', net, 0) AS stored_net_eur
FROM (
    SELECT version_name, count(*) AS rows_offered, sum(net_sales_eur) AS net,
        count(*) - count(version_name || brand || region || year || units || net_sales_eur) AS bad_rows,
        count(*) - count(DISTINCT row({_CELL})) AS surplus_rows
    FROM {_PLANS} LEFT JOIN product_master USING (sku_code) LEFT JOIN territory_master USING (territory_code)
    LEFT JOIN calendar_months USING (month_key) GROUP BY ALL)
LEFT JOIN plan_versions USING (version_name)"""

SNAPSHOT_FORECAST_VERSION = f"""
SELECT 'FC 2026-Q3' AS version_name, {_CELL}, if(frozen, coalesce(a.units, 0), f.units) AS units,
    if(frozen, coalesce(a.net_sales_eur, 0), f.net_sales_eur) AS net_sales_eur, brand AS brand_name, region
FROM (SELECT *, month_key <= (SELECT max(month_key) FROM calendar_months WHERE is_closed = 'Y') AS frozen
    FROM forecast_sheet WHERE version = 'FC 2026-Q2') f
LEFT JOIN {ACTUAL_CELLS} a USING ({_CELL})
LEFT JOIN product_master USING (sku_code) LEFT JOIN territory_master USING (territory_code)
WHERE NOT EXISTS (FROM forecast_sheet WHERE upper(version) = 'FC 2026-Q3')"""

ROLL_FORECAST_VERSIONS = f"""
WITH copies AS (
    SELECT cutoff_month, sku_code, month_key <= cutoff_month AS frozen, f.net_sales_eur AS typed,
        if(frozen, coalesce(a.net_sales_eur, 0), typed) AS net
    FROM forecast_sheet f LEFT JOIN {ACTUAL_CELLS} a USING ({_CELL}), (
        SELECT month_key AS cutoff_month FROM calendar_months
        WHERE is_closed = 'Y' AND month_key BETWEEN 202604 AND 202612)
    WHERE version = 'FC 2026-Q1' AND month_key || sku_code || territory_code IS NOT NULL)
SELECT 'FC ' || cutoff_month AS version_name, sku_code, cutoff_month,
    coalesce(sum(net) FILTER (frozen), 0) AS frozen_net_eur,
    coalesce(sum(net) FILTER (NOT frozen), 0) AS open_net_eur, coalesce(sum(net), 0) AS total_net_eur,
    total_net_eur - coalesce(lag(total_net_eur) OVER (PARTITION BY sku_code ORDER BY cutoff_month), sum(typed), 0)
        AS change_eur
FROM copies GROUP BY cutoff_month, sku_code"""

EXPORT_PLANNING_ACTUALS = f"""
SELECT * EXCLUDE (line_count) FROM {ACTUAL_CELLS}
WHERE month_key IN (SELECT month_key FROM calendar_months WHERE is_closed = 'Y')"""

PLAN_VARIANCES = f"""
SELECT brand AS brand_name, region, month_key, sum(net) AS actual_eur, sum(budget) AS budget_eur,
    sum(forecast) AS forecast_eur,
    actual_eur - budget_eur AS budget_var_eur, budget_var_eur / nullif(budget_eur, 0) AS budget_var_pct,
    actual_eur - forecast_eur AS forecast_var_eur, forecast_var_eur / nullif(forecast_eur, 0) AS forecast_var_pct,
    CASE WHEN budget_var_pct >= 0 THEN 'green' WHEN budget_var_pct IS NULL THEN NULL
        WHEN 20 * abs(budget_var_eur) <= abs(budget_eur) THEN 'amber' ELSE 'red' END AS traffic_light
FROM (FROM {COUNTED_SALES} UNION ALL BY NAME FROM {COUNTED_BUDGET} UNION ALL BY NAME
    SELECT brand, region, month_key, net_sales_eur AS forecast
    FROM forecast_sheet JOIN product_master USING (sku_code) JOIN territory_master USING (territory_code)
    JOIN calendar_months USING (month_key) WHERE version = 'FC 2026-Q2')
GROUP BY brand, region, month_key"""

PRICE_VOLUME_VARIANCE = f"""
SELECT year, brand_name, sum(actual) AS actual_eur, sum(planned) AS budget_eur,
    coalesce(sum(volume), 0) AS volume_effect_eur, coalesce(sum(actual - planned - volume), 0) AS price_effect_eur,
    coalesce(sum(actual - planned) FILTER (volume IS NULL), 0) AS unplanned_eur
FROM (
    SELECT year, brand_name, coalesce(sum(net), 0) AS actual, coalesce(sum(budget), 0) AS planned,
        nullif(sum(budget_units), 0) AS packs, (coalesce(sum(units), 0) - packs) * (planned * 100)::HUGEINT AS cents,
        (sign(cents * packs) * ((2 * abs(cents) + abs(packs)) // (2 * abs(packs))))::DECIMAL(35, 0) * 0.01 AS volume
    FROM (FROM {COUNTED_SALES} UNION ALL BY NAME FROM {COUNTED_BUDGET})
    WHERE is_closed = 'Y' GROUP BY year, brand_name, sku_code
    HAVING count(net) + count(budget) + count(budget_units) > 0)
GROUP BY ALL"""

PLAN_COVERAGE_GAPS = f"""
WITH scope AS (SELECT version_name, month_key FROM plan_versions JOIN calendar_months ON year = plan_year
    WHERE is_closed = 'Y'),
planned AS (
    SELECT version_name, {_CELL}, true AS is_planned, sum(net_sales_eur) AS plan_net
    FROM {_PLANS} JOIN scope USING (version_name, month_key)
    WHERE sku_code || territory_code IS NOT NULL GROUP BY ALL),
sold AS (SELECT version_name, {_CELL}, net_sales_eur AS net FROM {ACTUAL_CELLS} JOIN scope USING (month_key))
SELECT version_name, count(net) FILTER (is_planned) AS matched_cells,
    count(is_planned) FILTER (net IS NULL) AS plan_only_cells,
    count(net) FILTER (is_planned IS NULL) AS sold_only_cells,
    coalesce(sum(plan_net) FILTER (net IS NULL), 0) AS plan_only_net_eur,
    coalesce(sum(net) FILTER (is_planned IS NULL), 0) AS sold_only_net_eur
FROM plan_versions LEFT JOIN (FROM planned FULL JOIN sold USING (version_name, {_CELL})) USING (version_name)
GROUP BY ALL"""

FORECAST_REVISION = """
WITH totals AS (
    SELECT version, sku_code, territory_code, sum(net_sales_eur) AS net, sum(units) AS units
    FROM forecast_sheet WHERE sku_code || territory_code IS NOT NULL GROUP BY ALL)
SELECT sku_code, territory_code, o.net AS old_net_eur, n.net AS new_net_eur,
    coalesce(n.net, 0) - coalesce(o.net, 0) AS net_change_eur,
    (coalesce(n.units, 0) - coalesce(o.units, 0))::BIGINT AS units_change,
    CASE WHEN o.version IS NULL THEN 'added' WHEN n.version IS NULL THEN 'dropped'
        ELSE ['lowered', 'unchanged', 'raised'][2 + sign(net_change_eur)] END AS change_type
FROM (FROM totals WHERE version = 'FC 2026-Q1') o
FULL JOIN (FROM totals WHERE version = 'FC 2026-Q2') n USING (sku_code, territory_code)"""

FORECAST_MAPE = f"""
SELECT version_name, brand_name, count(*)::INT AS months_scored, sum(net) AS actual_net_eur,
    coalesce(sum(forecast), 0) AS forecast_net_eur, avg(abs(net - coalesce(forecast, 0)) / abs(net)) AS mape
FROM plan_versions JOIN {BRAND_MONTHS} ON month_key > cutoff_month AND month_key // 100 = plan_year
LEFT JOIN (
    SELECT version AS version_name, brand AS brand_name, month_key, sum(net_sales_eur) AS forecast
    FROM forecast_sheet JOIN product_master USING (sku_code) GROUP BY ALL)
    USING (version_name, brand_name, month_key)
WHERE version_type = 'Forecast' AND net <> 0 GROUP BY ALL"""

LOE_EROSION_CURVE = f"""
WITH series AS (
    SELECT brand_name, month_key, coalesce(units, 0)::BIGINT AS units,
        datediff('month', loss, make_date(month_key // 100, month_key % 100, 1))::INT AS months_since_loe
    FROM (SELECT brand AS brand_name, min(loe_date) AS loss FROM product_master GROUP BY ALL)
    JOIN calendar_months ON is_closed = 'Y' LEFT JOIN {BRAND_MONTHS} USING (brand_name, month_key))
SELECT brand_name, month_key, months_since_loe, units, baseline_units,
    if(baseline_units > 0, units / baseline_units, NULL) AS units_index
FROM series JOIN (
    SELECT brand_name, avg(units) AS baseline_units FROM series
    WHERE months_since_loe BETWEEN -6 AND -1 GROUP BY ALL) USING (brand_name)
WHERE months_since_loe >= 0"""

LOAD_RETURNED_PLANS = f"""
WITH plan_versions AS (
    FROM returned_versions r
    WHERE version_type <> 'Actual' AND upper(version_name) <> 'ACTUAL' AND NOT EXISTS (
        FROM (FROM main.plan_versions UNION ALL FROM returned_versions) o
        WHERE upper(o.version_name) = upper(r.version_name) AND o.version_name <> r.version_name)),
budget_sheet AS (FROM returned_plan_rows), forecast_sheet AS (FROM returned_plan_rows WHERE false)
SELECT v.*, version_type FROM ({LOAD_PLAN_VERSIONS}) v LEFT JOIN plan_versions USING (version_name)"""
