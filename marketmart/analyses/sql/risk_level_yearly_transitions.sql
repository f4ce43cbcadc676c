WITH years AS (
    SELECT
        symbol, year(trade_date)::INT AS trade_year,
        stddev_samp(change) / nullif(avg(close_price), 0) AS volatility,
        CASE WHEN volatility > 0.02 THEN 'High' WHEN volatility > 0.01 THEN 'Moderate' ELSE 'Low'
        END AS level
    FROM prices GROUP BY symbol, trade_year
)
SELECT
    later.trade_year, earlier.level AS from_level, later.level AS to_level, count(*) AS symbol_count
FROM years earlier
JOIN years later ON later.symbol = earlier.symbol AND later.trade_year = earlier.trade_year + 1
GROUP BY ALL
