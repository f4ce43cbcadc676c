SELECT company_id, symbol, clean_long_name AS long_name, industry_name IS NOT NULL AS recovered
FROM linked_companies WHERE exact_industry IS NULL
