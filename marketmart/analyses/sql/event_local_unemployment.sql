WITH reports AS (
    SELECT state_area, report_date, avg(unemployment_rate) AS unemployment_rate
    FROM labor WHERE unemployment_rate IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL
)
SELECT symbol, trade_date AS event_date, move AS price_move, city, report_date, unemployment_rate
FROM (FROM facts WHERE move > 0.05)
ASOF LEFT JOIN reports ON city = state_area AND trade_date >= report_date
