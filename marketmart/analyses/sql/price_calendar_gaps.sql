WITH neighbours AS (
    SELECT
        symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS last_seen,
        trade_date AS next_seen
    FROM facts GROUP BY symbol, trade_date
),
market_days AS (SELECT DISTINCT trade_date FROM facts WHERE isodow(trade_date) <= 5)
SELECT symbol, last_seen, next_seen, count(*)::INT AS missing_days
FROM neighbours JOIN market_days ON trade_date > last_seen AND trade_date < next_seen GROUP BY ALL
