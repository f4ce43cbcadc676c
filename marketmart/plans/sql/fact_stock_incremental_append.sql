SELECT
    row_number() OVER (ORDER BY load_no, trade_date, symbol, open_price, close_price, volume)
        AS fact_id,
    load_no, symbol, trade_date, open_price AS opening_price, close_price AS closing_price, volume,
    average_daily_volume, vwap
FROM (SELECT *, CASE WHEN received_at < DATE '2023-07-01' THEN 1 ELSE 2 END AS load_no FROM facts)
JOIN fact_measures USING (symbol)
