WITH newcomers AS (
    SELECT * FROM new_listings ANTI JOIN companies USING (symbol) WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY market_cap DESC, long_name, city, short_name, sector, industry, exchange_name
    ) = 1
),
stored AS (FROM linked_companies UNION ALL BY NAME FROM newcomers),
findings(finding, key_text) AS (
    SELECT 'linked', industry_name FROM stored WHERE industry_name IS NOT NULL
    UNION ALL SELECT 'unlinked', symbol FROM stored WHERE industry_name IS NULL
    UNION ALL SELECT 'unmatched_industry', industry
    FROM stored ANTI JOIN known_industries known ON known.industry_name = industry
    UNION ALL SELECT 'unmatched_sector', sector FROM stored ANTI JOIN companies USING (sector)
    UNION ALL SELECT 'unmatched_exchange', exchange_name
    FROM stored ANTI JOIN companies USING (exchange_name)
    UNION ALL SELECT 'unloaded_prices', symbol
    FROM (FROM stock_prices UNION ALL FROM listing_prices)
    SEMI JOIN newcomers USING (symbol) JOIN parsed_dates ON text = trade_date
    WHERE year(day) BETWEEN 2000 AND 2030
)
SELECT finding, key_text, count(*) AS row_count FROM findings GROUP BY ALL
