SELECT
    symbol, long_name, trade_date, open_price AS opening_price, close_price AS closing_price,
    change AS price_change, reported_percent AS price_change_percentage, volume
FROM facts
