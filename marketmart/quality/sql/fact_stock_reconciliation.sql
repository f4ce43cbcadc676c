SELECT
    CASE
        WHEN prices.symbol IS NULL THEN 'null_symbol'
        WHEN symbols.symbol IS NULL THEN 'unknown_symbol'
        WHEN trade_date IS NULL THEN 'no_date'
        WHEN year(trade_date) NOT BETWEEN 2000 AND 2030 THEN 'outside_calendar'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count, count(DISTINCT prices.symbol) AS symbol_count,
    sum(volume)::BIGINT AS total_volume
FROM prices LEFT JOIN symbols USING (symbol) GROUP BY outcome
