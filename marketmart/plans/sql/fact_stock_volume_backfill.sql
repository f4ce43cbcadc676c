SELECT
    symbol, trade_date, open_price AS opening_price, close_price AS closing_price,
    first_value(volume) OVER (
        PARTITION BY symbol, trade_date ORDER BY received_at DESC, volume DESC
    ) AS volume
FROM facts
