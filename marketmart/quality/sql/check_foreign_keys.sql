SELECT check_name, key_text, count(*) AS row_count
FROM (
    SELECT 'price_company' AS check_name, symbol AS key_text
    FROM stock_prices ANTI JOIN companies USING (symbol)
    UNION ALL SELECT 'price_calendar', trade_date::VARCHAR
    FROM prices WHERE year(trade_date) NOT BETWEEN 2000 AND 2030
    UNION ALL SELECT 'company_area', city
    FROM companies ANTI JOIN labor_stats ON city = state_area
    UNION ALL SELECT 'company_industry', industry
    FROM companies ANTI JOIN known_industries ON industry = industry_name
)
WHERE key_text IS NOT NULL GROUP BY ALL
