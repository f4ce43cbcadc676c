WITH latest AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY received_at DESC, volume DESC, close_price DESC, open_price DESC
    ) = 1
)
SELECT
    trade_date, CASE WHEN reported_percent > 0 THEN 'up' ELSE 'down' END AS direction,
    (row_number() OVER (
        PARTITION BY trade_date, reported_percent > 0 ORDER BY abs(reported_percent) DESC, symbol
    ))::INT AS rank_no,
    symbol, reported_percent AS price_change_percentage
FROM latest WHERE reported_percent <> 0 QUALIFY rank_no <= 5
