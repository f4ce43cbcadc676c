WITH moves AS (
    SELECT symbol, trade_date, open_price, close_price FROM posted_prices
    WHERE abs(close_price - open_price) / nullif(open_price, 0) > 0.005
        AND symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY delivery DESC, open_price DESC, close_price DESC
    ) = 1
),
versions AS (
    SELECT *, DATE '2024-01-01' AS valid_from FROM first_versions
    UNION ALL SELECT *, DATE '2024-06-01' FROM (FROM moves EXCEPT FROM first_versions)
)
SELECT
    row_number() OVER (
        ORDER BY valid_from, if(valid_from = DATE '2024-01-01', trade_date, NULL), symbol, trade_date
    ) AS event_id,
    trade_date AS event_date, symbol AS event_name, 'Significant Price Change' AS event_type,
    if(abs(close_price - open_price) / open_price > 0.05, 'High Impact', 'Moderate Impact')
        AS impact,
    open_price, close_price, abs(close_price - open_price) AS absolute_change, valid_from,
    lead(valid_from, 1, DATE '2025-12-31') OVER history AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current
FROM versions WINDOW history AS (PARTITION BY symbol, trade_date ORDER BY valid_from)
