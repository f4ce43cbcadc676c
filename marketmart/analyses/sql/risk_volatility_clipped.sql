WITH RECURSIVE remaining AS (
    SELECT 0 AS pass, symbol, change, close_price
    FROM prices WHERE symbol IS NOT NULL AND change IS NOT NULL
    UNION ALL
    SELECT pass + 1, symbol, change, close_price FROM remaining WHERE pass < 10
    WINDOW own AS (PARTITION BY symbol)
    QUALIFY min(change) OVER own = max(change) OVER own
        OR abs(change - avg(change) OVER own) <= 3 * stddev_samp(change) OVER own
)
SELECT
    symbol, count(*) FILTER (pass = 10) AS kept_rows,
    count(*) FILTER (pass = 0) - kept_rows AS removed_rows,
    stddev_samp(change) FILTER (pass = 10) / nullif(avg(close_price) FILTER (pass = 10), 0)
        AS volatility,
    CASE WHEN volatility > 0.02 THEN 'High' WHEN volatility > 0.01 THEN 'Moderate' ELSE 'Low'
    END AS risk_level
FROM remaining GROUP BY symbol
