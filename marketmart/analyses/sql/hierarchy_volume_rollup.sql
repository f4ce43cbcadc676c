SELECT
    year(trade_date)::INT AS trade_year,
    CASE grouping(sector_name, industry_name)
        WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market'
    END AS rollup_level,
    sector_name, industry_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
    sum(volume)::BIGINT AS total_volume
FROM facts
JOIN (
    SELECT symbol, min(industry_name) AS industry_name FROM linked_companies GROUP BY symbol
) USING (symbol)
JOIN known_industries USING (industry_name)
GROUP BY trade_year, ROLLUP (sector_name, industry_name)
