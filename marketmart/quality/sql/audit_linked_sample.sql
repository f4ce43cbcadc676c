SELECT symbol, clean_long_name AS long_name, industry_name
FROM linked_companies WHERE industry_name IS NOT NULL ORDER BY ALL LIMIT 10
