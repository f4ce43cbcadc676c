SELECT
    symbol, trade_date, open_price, close_price, volume,
    count(*) OVER (PARTITION BY symbol, trade_date) AS deliveries,
    (received_at::DATE - trade_date)::INT AS days_late
FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY received_at DESC, volume DESC, close_price DESC, open_price DESC
) = 1
