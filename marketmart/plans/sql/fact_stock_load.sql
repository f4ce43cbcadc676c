SELECT
    row_number() OVER (ORDER BY trade_date, symbol, open_price, close_price, volume) AS fact_id,
    symbol, long_name, trade_date, open_price AS opening_price, close_price AS closing_price,
    change AS price_change, reported_percent AS price_change_percentage, volume,
    average_daily_volume, vwap
FROM facts JOIN fact_measures USING (symbol)
