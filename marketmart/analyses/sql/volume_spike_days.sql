SELECT symbol, trade_date, day_volume, avg(day_volume) OVER earlier AS baseline_volume, largest_move
FROM (
    SELECT symbol, trade_date, sum(volume)::BIGINT AS day_volume, max(move) AS largest_move
    FROM facts WHERE volume IS NOT NULL GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 20 AND baseline_volume > 0
    AND 20 * day_volume > 3 * sum(day_volume) OVER earlier
