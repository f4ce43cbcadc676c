WITH latest AS (
    SELECT * FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT
    symbol, trade_date,
    if(correction_id IS NULL, facts.open_price, latest.open_price) AS opening_price,
    if(correction_id IS NULL, facts.close_price, latest.close_price) AS closing_price,
    if(correction_id IS NULL, facts.volume, latest.volume) AS volume,
    closing_price - opening_price AS price_change,
    round((100 * price_change / nullif(opening_price, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS price_change_percentage,
    correction_id
FROM facts LEFT JOIN latest USING (symbol, trade_date)
