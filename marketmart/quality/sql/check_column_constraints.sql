WITH member_names AS (
    FROM (SELECT sector, industry, exchange_name FROM companies)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (sector, industry, exchange_name))
),
members AS (
    SELECT
        column_name,
        count(*) FILTER (listed AND text IS NULL) AS not_null,
        count(*) FILTER (length(text) > 255) AS max_length
    FROM (VALUES ('sector'), ('industry'), ('exchange_name')) checked(column_name)
    LEFT JOIN (SELECT *, true AS listed FROM member_names) USING (column_name)
    GROUP BY column_name
),
invalid_dates AS (SELECT text FROM parsed_dates WHERE day IS NULL)
SELECT 'companies' AS table_name, column_name, rule_name, violations
FROM members UNPIVOT (violations FOR rule_name IN (not_null, max_length))
UNION ALL SELECT 'companies', 'revenue_growth', 'decimal_range', count(*)
FROM companies WHERE abs(revenue_growth) >= 999.995
UNION ALL SELECT 'stock_prices', 'symbol', 'max_length', count(*)
FROM stock_prices WHERE length(symbol) > 50
UNION ALL SELECT 'stock_prices', 'trade_date', 'valid_date', count(*)
FROM stock_prices JOIN invalid_dates ON text = trade_date
UNION ALL SELECT 'stock_prices', 'open_price', 'non_zero', count(*)
FROM stock_prices WHERE open_price = 0
UNION ALL SELECT 'labor_stats', 'state_area', 'max_length', count(*)
FROM labor_stats WHERE length(state_area) > 255
UNION ALL SELECT 'labor_stats', 'fips_code', 'max_length', count(*)
FROM labor_stats WHERE length(fips_code) > 10
UNION ALL SELECT 'labor_stats', 'report_date', 'valid_date', count(*)
FROM labor_stats JOIN invalid_dates ON text = report_date
UNION ALL SELECT 'labor_stats', 'unemployment_rate', 'decimal_range', count(*)
FROM labor_stats WHERE abs(unemployment_rate) >= 999.995
