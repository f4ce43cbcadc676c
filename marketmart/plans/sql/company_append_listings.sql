WITH listings AS (
    SELECT * FROM new_listings ANTI JOIN companies USING (symbol) WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY market_cap DESC, long_name, city) = 1
)
SELECT company_id, symbol, clean_long_name AS long_name, city AS headquarters, false AS is_new
FROM company_rows
UNION ALL
SELECT
    (SELECT count(*) FROM companies) + row_number() OVER (ORDER BY symbol),
    symbol, cleaned, city, true
FROM listings LEFT JOIN cleaned_names ON raw = long_name
