"""The report queries stated in plain SQL (DuckDB dialect) over the source tables. Tests compare the two."""

NET = "(gross_sales_eur - discount_eur - rebate_eur)"

# The sales, budget and market rows that match every master, with the masters' attributes.
COUNTED_SALES = f"""(
    SELECT *, brand AS brand_name, {NET} AS net, {NET} - units * cogs_per_unit_eur::DECIMAL(22, 2) AS margin
    FROM stored_sales JOIN product_master USING (sku_code) JOIN customer_master USING (customer_code)
    JOIN territory_master USING (territory_code) JOIN calendar_months USING (month_key))"""
COUNTED_BUDGET = """(
    SELECT * RENAME (units AS budget_units), brand AS brand_name, net_sales_eur AS budget
    FROM budget_sheet JOIN product_master USING (sku_code) JOIN territory_master USING (territory_code)
    JOIN calendar_months USING (month_key) WHERE lower(version) LIKE 'budget%')"""
COUNTED_MARKET = """(
    SELECT *, brand AS brand_name
    FROM market_sheet JOIN territory_master USING (territory_code) JOIN calendar_months USING (month_key)
    JOIN (SELECT brand, min(therapeutic_area) AS therapeutic_area FROM product_master GROUP BY brand)
        USING (brand))"""
ACTUAL_CELLS = f"""(
    SELECT month_key, sku_code, territory_code, count(*) AS line_count, sum(units)::BIGINT AS units,
        sum({NET}) AS net_sales_eur
    FROM stored_sales JOIN customer_master USING (customer_code) GROUP BY ALL)"""

_FACTS = f"""WITH sales AS {COUNTED_SALES}, budgets AS {COUNTED_BUDGET}, market AS {COUNTED_MARKET},
    facts AS (FROM sales UNION ALL BY NAME FROM budgets UNION ALL BY NAME FROM market)"""
_FLAG = """CASE WHEN var_vs_budget_pct >= 0 THEN 'favourable' WHEN var_vs_budget_pct < 0 THEN 'unfavourable'
    END AS variance_flag"""

# Sums per cell and month, and the ratios of a cell from those monthly sums.
_MONTHLY = "sum(net) AS net, sum(margin) AS margin, sum(budget) AS budget, sum(market_value_eur) AS worth"
_MATCHED = "sum(budget) FILTER (net IS NOT NULL)"
_VARIANCE = f"(sum(net) - {_MATCHED}) / nullif({_MATCHED}, 0) AS var_vs_budget_pct"
_MARGIN_PCT = "sum(margin) / nullif(sum(net), 0) AS gross_margin_pct"
_SHARE_PCT = "sum(net) / nullif(sum(worth), 0) AS market_share_pct"
_AGAINST_BUDGET_AND_MARKET = f"""sum(net) AS net_sales_eur, sum(budget) AS budget_eur,
    sum(worth) AS market_value_eur, {_SHARE_PCT}, {_VARIANCE}"""
_LINE_TOTALS = (
    "count(*) AS line_count, sum(units)::BIGINT AS units, sum(net) AS net_sales_eur"
)

_CHOICES = f"""{_FACTS},
    monthly AS (
        SELECT year, month_key, region, {_MONTHLY} FROM facts GROUP BY year, month_key, ROLLUP (region)),
    choices AS (
        FROM (SELECT year, month_key FROM calendar_months UNION SELECT year, NULL FROM calendar_months),
            (SELECT region FROM territory_master UNION SELECT NULL))"""
_SAME_YEAR_AND_REGION = "m.year = c.year AND m.region IS NOT DISTINCT FROM c.region"
_CHOSEN_MONTHS = f"""choices c LEFT JOIN monthly m
    ON {_SAME_YEAR_AND_REGION} AND m.month_key = coalesce(c.month_key, m.month_key)"""

SALES_ENRICHED = f"""
SELECT transaction_id, invoice_date, month_key, year, quarter, sku_code, sku_name, brand_name,
    therapeutic_area, customer_code, customer_name, channel, territory_code, territory_name, region, country,
    sales_rep, units, gross_sales_eur, discount_eur, rebate_eur, net::DECIMAL(14, 2) AS net_sales_eur,
    (net - margin)::DECIMAL(22, 2) AS cogs_eur, margin::DECIMAL(22, 2) AS gross_margin_eur
FROM {COUNTED_SALES}"""

ACTUALS_AT_PLAN_GRAIN = f"SELECT * FROM {ACTUAL_CELLS}"

BUDGET_VS_ACTUAL_LONG = f"""
SELECT 'Actual' AS version_name, * EXCLUDE (line_count) FROM {ACTUAL_CELLS}
UNION ALL FROM budget_sheet UNION ALL FROM forecast_sheet"""

CONTROL_TOTALS = f"""
WITH layers(layer, row_count, units, net_sales_eur) AS (
    SELECT 'fact', count(*), coalesce(sum(units), 0)::BIGINT, coalesce(sum({NET}), 0) FROM stored_sales
    UNION ALL
    SELECT 'enriched', count(*), coalesce(sum(units), 0)::BIGINT, coalesce(sum(net), 0) FROM {COUNTED_SALES}
    UNION ALL
    SELECT 'actual', count(*), coalesce(sum(units), 0)::BIGINT, coalesce(sum(net_sales_eur), 0)
    FROM {ACTUAL_CELLS})
SELECT l.*, l.units = f.units AND l.net_sales_eur = f.net_sales_eur AS matches_fact
FROM layers l JOIN layers f ON f.layer = 'fact'"""

MONTHLY_TOTALS = f"SELECT month_key, {_LINE_TOTALS} FROM {COUNTED_SALES} GROUP BY ALL"

VERSION_TOTALS = f"""
SELECT version_name, count(*) AS row_count, sum(net_sales_eur) AS net_sales_eur,
    row_number() OVER (ORDER BY version_name NULLS FIRST)::INT AS sort_rank
FROM ({BUDGET_VS_ACTUAL_LONG}) GROUP BY version_name"""

MARKET_SHARE_BY_VALUE = f"""{_FACTS}
SELECT brand_name, territory_code, month_key, net AS net_sales_eur, worth AS market_value_eur,
    net / nullif(worth, 0) AS market_share_pct
FROM (SELECT brand_name, territory_code, month_key, {_MONTHLY} FROM facts GROUP BY ALL)
WHERE coalesce(net, worth) IS NOT NULL"""

MARKET_SHARE_BY_UNITS = f"""{_FACTS}
SELECT year, quarter, brand_name, region, sum(units)::BIGINT AS units,
    sum(market_units)::BIGINT AS market_units, sum(units) / nullif(sum(market_units), 0) AS unit_share_pct
FROM facts WHERE coalesce(units, market_units) IS NOT NULL GROUP BY ALL"""

NET_SALES_YTD = f"""
SELECT sku_code, territory_code, c.month_key, sum(net) FILTER (s.month_key = c.month_key) AS net_sales_eur,
    sum(net) AS net_sales_ytd_eur
FROM {COUNTED_SALES} s JOIN calendar_months c ON c.year = s.year AND c.month_key >= s.month_key
GROUP BY sku_code, territory_code, c.month_key"""

BUDGET_VARIANCE_BY_SKU = f"""{_FACTS}
SELECT *, {_FLAG} FROM (
    SELECT year, sku_code, territory_code, sum(net) AS net_sales_eur, sum(budget) AS budget_eur,
        {_MATCHED} AS matched_budget_eur, {_VARIANCE}
    FROM (SELECT year, sku_code, territory_code, month_key, {_MONTHLY} FROM facts GROUP BY ALL) GROUP BY ALL)
WHERE coalesce(net_sales_eur, budget_eur) IS NOT NULL"""

CHANNEL_MEASURES = f"""{_FACTS},
    monthly AS (
        SELECT year, month_key, c.channel, {_MONTHLY}
        FROM facts f JOIN (SELECT DISTINCT channel FROM customer_master) c
            ON c.channel = coalesce(f.channel, c.channel) GROUP BY ALL)
SELECT year, channel, {_AGAINST_BUDGET_AND_MARKET}
FROM monthly WHERE coalesce(net, budget, worth) IS NOT NULL GROUP BY ALL"""

SLICED_MEASURES = f"""{_FACTS},
    monthly AS (
        SELECT brand_name, country, month_key, {_MONTHLY}
        FROM (FROM sales WHERE status = 'Active' AND channel IN ('Hospital', 'Tender')
            UNION ALL BY NAME FROM budgets WHERE status = 'Active' UNION ALL BY NAME FROM market)
        WHERE year = 2026 AND quarter IN ('Q1', 'Q2') GROUP BY ALL)
SELECT brand_name, country, {_AGAINST_BUDGET_AND_MARKET}
FROM monthly WHERE coalesce(net, budget, worth) IS NOT NULL GROUP BY ALL"""

MEASURE_CUBE = f"""{_FACTS},
    monthly AS (
        SELECT month_key, brand_name, region, sum(units)::BIGINT AS units, {_MONTHLY}
        FROM facts GROUP BY month_key, CUBE (brand_name, region))
SELECT c.month_key, k.brand_name, k.region, net AS net_sales_eur, units, margin AS gross_margin_eur,
    worth AS market_value_eur, budget AS budget_eur, margin / nullif(net, 0) AS gross_margin_pct,
    net / nullif(worth, 0) AS market_share_pct,
    sum(net) OVER (PARTITION BY k.brand_name, k.region, c.year ORDER BY c.month_key) AS net_sales_ytd_eur,
    (net - budget) / nullif(budget, 0) AS var_vs_budget_pct
FROM calendar_months c JOIN (SELECT DISTINCT brand_name, region FROM monthly) k ON true
LEFT JOIN monthly m ON m.month_key = c.month_key AND m.brand_name IS NOT DISTINCT FROM k.brand_name
    AND m.region IS NOT DISTINCT FROM k.region
QUALIFY coalesce(net_sales_ytd_eur, worth, budget) IS NOT NULL"""

EVALUATE_ANY_SELECTION = f"""{_FACTS},
    chosen AS (
        FROM (FROM sales WHERE status = 'Active' UNION ALL BY NAME FROM budgets WHERE status = 'Active'
            UNION ALL BY NAME FROM market)
        WHERE year IN (2025, 2026)),
    monthly AS (
        SELECT depth, month_key, if(depth >= 3, therapeutic_area, NULL) AS area, c.channel,
            sum(units) AS units, {_MONTHLY}
        FROM chosen f JOIN range(5) levels(depth) ON true
        LEFT JOIN (SELECT DISTINCT channel FROM customer_master) c
            ON depth = 4 AND c.channel = coalesce(f.channel, c.channel)
        WHERE depth < 4 OR c.channel IS NOT NULL GROUP BY ALL),
    periods AS (
        SELECT depth, if(depth >= 1, c.year, NULL) AS shown_year, if(depth >= 2, quarter, NULL) AS shown_quarter,
            list(month_key) AS months, max(month_key) AS last_month, arg_max(c.year, month_key) AS last_year
        FROM calendar_months c, range(5) levels(depth) WHERE c.year IN (2025, 2026) GROUP BY ALL),
    counted AS (
        SELECT depth, shown_year, shown_quarter, area, channel, units, net, margin, budget, worth
        FROM monthly JOIN periods USING (depth) WHERE list_contains(months, month_key)
        UNION ALL BY NAME
        SELECT depth, shown_year, shown_quarter, area, channel, net AS to_date
        FROM monthly JOIN periods USING (depth) JOIN calendar_months USING (month_key)
        WHERE year = last_year AND month_key <= last_month)
SELECT array_to_string(['year', 'quarter', 'therapeutic_area', 'channel'][:depth], ',') AS grouped_by,
    shown_year AS year, shown_quarter AS quarter, area AS therapeutic_area, channel,
    sum(net) AS net_sales_eur, sum(units)::BIGINT AS units, sum(margin) AS gross_margin_eur,
    sum(worth) AS market_value_eur, sum(budget) AS budget_eur, {_MARGIN_PCT}, {_SHARE_PCT},
    sum(to_date) AS net_sales_ytd_eur, {_VARIANCE}
FROM counted WHERE coalesce(net, budget, worth, to_date) IS NOT NULL
GROUP BY depth, shown_year, shown_quarter, area, channel"""

BRAND_REGION_CONSOLIDATION = f"""
SELECT brand_name, region, month_key, {_LINE_TOTALS}, sum(net) / count(*) AS mean_line_eur
FROM {COUNTED_SALES} GROUP BY ALL"""

OVERVIEW_KPIS = f"""{_CHOICES}
SELECT year, month_key, region,
    (SELECT sum(net) FROM monthly m WHERE {_SAME_YEAR_AND_REGION}
        AND m.month_key <= coalesce(c.month_key, m.month_key)) AS net_sales_ytd_eur,
    gross_margin_pct, market_share_pct, var_vs_budget_pct, {_FLAG}
FROM (SELECT c.*, {_MARGIN_PCT}, {_SHARE_PCT}, {_VARIANCE} FROM {_CHOSEN_MONTHS} GROUP BY ALL) c"""

BUDGET_KPIS = f"""{_CHOICES}
SELECT year, month_key, region, net_sales_eur,
    (SELECT sum(budget) FROM monthly m WHERE {_SAME_YEAR_AND_REGION}) AS full_year_budget_eur,
    var_vs_budget_pct, {_FLAG}
FROM (SELECT c.*, sum(net) AS net_sales_eur, {_VARIANCE} FROM {_CHOSEN_MONTHS} GROUP BY ALL) c"""

MONTHLY_TREND = f"""{_FACTS}
SELECT month_key, region, year, month_start, sum(net) AS net_sales_eur, sum(budget) AS budget_eur
FROM facts WHERE coalesce(net, budget) IS NOT NULL GROUP BY month_key, year, month_start, ROLLUP (region)"""

REGION_PERFORMANCE = f"""{_CHOICES}
SELECT *, {_FLAG}, CASE WHEN region IS NOT NULL THEN
    row_number() OVER (PARTITION BY year, region IS NULL ORDER BY net_sales_eur DESC, region)::INT
    END AS sort_rank
FROM (SELECT year, region, sum(net) AS net_sales_eur, {_MARGIN_PCT}, {_SHARE_PCT}, {_VARIANCE}
    FROM monthly GROUP BY ALL)
WHERE net_sales_eur IS NOT NULL"""

BRAND_VARIANCE = f"""{_FACTS}
SELECT *, {_FLAG}, CASE WHEN brand_name IS NOT NULL THEN row_number() OVER (
    PARTITION BY year, brand_name IS NULL ORDER BY var_vs_budget_pct NULLS LAST, brand_name)::INT
    END AS sort_rank
FROM (SELECT year, brand_name, sum(net) AS net_sales_eur, {_VARIANCE}
    FROM (SELECT year, brand_name, {_MONTHLY} FROM facts GROUP BY year, month_key, ROLLUP (brand_name))
    GROUP BY ALL)
WHERE net_sales_eur IS NOT NULL"""

BRAND_SKU_SALES = f"""{_FACTS}
SELECT year, brand_name, sku_name, sum(net) AS net_sales_eur,
    row_number() OVER (PARTITION BY year, brand_name ORDER BY sum(net) DESC, sku_name)::INT AS sort_rank
FROM sales GROUP BY year, brand_name, sku_name
UNION ALL
SELECT year, brand_name, NULL, sum(net),
    row_number() OVER (PARTITION BY year ORDER BY sum(net) DESC, brand_name)::INT
FROM sales GROUP BY year, brand_name"""

SLICER_MEMBERS = """
SELECT 'year' AS slicer, year::VARCHAR AS label, row_number() OVER (ORDER BY year)::INT AS sort_rank
FROM calendar_months GROUP BY year
UNION ALL
SELECT 'month', month_name, row_number() OVER (ORDER BY min(month_start), month_name)::INT
FROM calendar_months GROUP BY month_name
UNION ALL
SELECT 'region', region, row_number() OVER (ORDER BY region)::INT FROM territory_master GROUP BY region"""

PRODUCT_HIERARCHY_MARGIN = f"""
SELECT year, CASE grouping(therapeutic_area, brand, sku_code)
        WHEN 0 THEN 'sku' WHEN 1 THEN 'brand' WHEN 3 THEN 'area' ELSE 'total' END AS level,
    therapeutic_area, brand AS brand_name, sku_code, sum(units)::BIGINT AS units, sum(net) AS net_sales_eur,
    sum(margin) AS gross_margin_eur, {_MARGIN_PCT}
FROM (SELECT *, {NET} AS net, {NET} - units * cogs_per_unit_eur::DECIMAL(22, 2) AS margin
    FROM stored_sales JOIN product_master USING (sku_code) JOIN calendar_months USING (month_key))
GROUP BY year, ROLLUP (therapeutic_area, brand, sku_code)"""

GEOGRAPHY_CALENDAR_TOTALS = f"""
SELECT country, region, territory_code, year, quarter, month_key, {_LINE_TOTALS}
FROM (SELECT *, {NET} AS net FROM stored_sales) JOIN customer_master USING (customer_code)
JOIN territory_master USING (territory_code) JOIN calendar_months USING (month_key)
GROUP BY ROLLUP (country, region, territory_code), ROLLUP (year, quarter, month_key) HAVING count(*) > 0"""

CUSTOMER_SCORECARD = f"""
SELECT year, customer_code, territory_code, channel, sum(units)::BIGINT AS units, sum(net) AS net_sales_eur,
    sum(margin) AS gross_margin_eur, {_MARGIN_PCT},
    sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY year, territory_code), 0) AS territory_share_pct,
    row_number() OVER (PARTITION BY year, territory_code ORDER BY sum(net) DESC, customer_code)
        AS territory_rank
FROM {COUNTED_SALES} GROUP BY year, customer_code, territory_code, channel"""

TOP_BRANDS = f"""
SELECT year, region,
    row_number() OVER (PARTITION BY year, region ORDER BY sum(net) DESC, brand_name)::INT AS sales_rank,
    brand_name, sum(net) AS net_sales_eur,
    sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY year, region), 0) AS share_of_sales_pct
FROM {COUNTED_SALES} GROUP BY year, brand_name, ROLLUP (region) QUALIFY sales_rank <= 10"""

AVERAGE_SELLING_PRICE = f"""
SELECT sku_code, channel, month_key, sum(units)::BIGINT AS units, sum({NET}) AS net_sales_eur,
    sum({NET}) / nullif(sum(units), 0) AS asp_eur, asp_eur / nullif(list_price_eur, 0) AS price_to_list_pct
FROM stored_sales JOIN product_master USING (sku_code) JOIN customer_master USING (customer_code)
GROUP BY sku_code, channel, month_key, list_price_eur"""

GROSS_TO_NET = f"""
SELECT year, quarter, brand AS brand_name, channel, sum(gross_sales_eur) AS gross_sales_eur,
    sum(discount_eur) AS discount_eur, sum(rebate_eur) AS rebate_eur, sum({NET}) AS net_sales_eur,
    sum(discount_eur + rebate_eur) / nullif(sum(gross_sales_eur), 0) AS gross_to_net_pct
FROM stored_sales JOIN product_master USING (sku_code) JOIN customer_master USING (customer_code)
JOIN calendar_months USING (month_key) GROUP BY ALL"""

SALES_RETURNS = f"""
SELECT sku_code, month_key, count(*) AS line_count, count(*) FILTER (units < 0) AS return_lines,
    (sum(units) FILTER (units < 0))::BIGINT AS returned_units,
    sum({NET}) FILTER (units < 0) AS returned_net_eur, sum(units)::BIGINT AS net_units,
    -returned_units / sum(units) FILTER (units > 0) AS return_rate
FROM stored_sales GROUP BY sku_code, month_key HAVING min(units) < 0"""

YOY_GROWTH = f"""
WITH cells AS (SELECT brand_name, region, month_key, sum(net) AS net FROM {COUNTED_SALES} GROUP BY ALL)
SELECT c.brand_name, c.region, c.month_key, c.net AS net_sales_eur, p.net AS prior_net_eur,
    (c.net - p.net) / nullif(p.net, 0) AS yoy_growth_pct
FROM cells c LEFT JOIN cells p
    ON p.brand_name = c.brand_name AND p.region = c.region AND p.month_key = c.month_key - 100"""

SALES_PER_REP = f"""
WITH sold AS (FROM {ACTUAL_CELLS} JOIN territory_master USING (territory_code)
    JOIN calendar_months USING (month_key))
SELECT year, territory_code, sales_rep,
    (SELECT sum(s.net_sales_eur) FROM sold s WHERE s.year = y.year AND s.territory_code = t.territory_code)
        AS net_sales_eur,
    (SELECT sum(s.net_sales_eur) FROM sold s WHERE s.year = y.year AND s.sales_rep = t.sales_rep)
        AS rep_net_eur,
    (SELECT nullif(count(*), 0) FROM territory_master o WHERE o.sales_rep = t.sales_rep)::INT
        AS rep_territories
FROM territory_master t, (SELECT DISTINCT year FROM calendar_months) y"""

RUN_RATE_VS_BUDGET = f"""{_FACTS},
    latest AS (SELECT max(month_key) AS as_of_month, arg_max(year, month_key) AS year
        FROM calendar_months WHERE is_closed = 'Y')
SELECT brand_name, as_of_month, sum(net) FILTER (month_key <= as_of_month) AS ytd_net_eur,
    ytd_net_eur * 12 / (as_of_month % 100) AS run_rate_eur, sum(budget) AS full_year_budget_eur,
    (run_rate_eur - full_year_budget_eur) / nullif(full_year_budget_eur, 0) AS gap_pct
FROM facts JOIN latest USING (year) GROUP BY brand_name, as_of_month
HAVING coalesce(ytd_net_eur, full_year_budget_eur) IS NOT NULL"""

EXACT_ACTIVE_CUSTOMERS = """
SELECT year, quarter, brand AS brand_name, count(*) AS line_count, count(DISTINCT customer_code) AS customers
FROM stored_sales JOIN product_master USING (sku_code) JOIN calendar_months USING (month_key)
WHERE units > 0 GROUP BY year, CUBE (quarter, brand)"""
