WITH successors AS (
    (
        SELECT symbol, trade_date, open_price, close_price FROM usable_corrections
        QUALIFY row_number() OVER (
            PARTITION BY symbol, trade_date ORDER BY issued_at DESC, correction_id DESC
        ) = 1
    )
    EXCEPT FROM first_versions
),
versions AS (
    SELECT earlier.*, DATE '2024-01-01' AS valid_from, later.symbol IS NULL AS is_current
    FROM first_versions earlier LEFT JOIN successors later USING (symbol, trade_date)
    UNION ALL SELECT *, DATE '2024-06-01', true FROM successors
)
SELECT
    symbol AS event_name, trade_date AS event_date, valid_from,
    CASE WHEN is_current THEN DATE '2025-12-31' ELSE DATE '2024-06-01' END AS valid_to,
    is_current, open_price, close_price, abs(close_price - open_price) AS absolute_change,
    CASE
        WHEN absolute_change / open_price > 0.05 THEN 'High Impact'
        WHEN absolute_change / open_price > 0.005 THEN 'Moderate Impact'
        ELSE 'Low Impact'
    END AS impact
FROM versions
