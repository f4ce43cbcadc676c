SELECT check_name, key_text, key_date, count(*) AS row_count
FROM (
    SELECT 'company_symbol' AS check_name, symbol AS key_text, NULL::DATE AS key_date FROM companies
    UNION ALL
    SELECT 'price_symbol_day', symbol, trade_date FROM prices WHERE trade_date IS NOT NULL
    UNION ALL
    SELECT 'labor_area_day', state_area, report_date FROM labor WHERE report_date IS NOT NULL
    UNION ALL
    SELECT 'exchange_code', exchange_name[:3] || '_Code', NULL FROM companies GROUP BY exchange_name
)
WHERE key_text IS NOT NULL GROUP BY ALL HAVING count(*) > 1
