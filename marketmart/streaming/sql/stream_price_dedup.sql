SELECT DISTINCT symbol, trade_date, open_price, close_price, volume
FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
