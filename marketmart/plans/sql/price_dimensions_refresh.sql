WITH loads AS (SELECT *, received_at < DATE '2023-07-01' AS is_old FROM prices),
per_symbol AS (
    SELECT
        symbol, bool_or(is_old) AS was_rated,
        stddev_samp(change) FILTER (is_old) / nullif(avg(close_price) FILTER (is_old), 0) AS before,
        count(*) FILTER (move > 0.005 AND is_old) AS old_events,
        count(*) FILTER (move > 0.005 AND NOT is_old) AS new_events,
        count(*) FILTER (move > 0.05) AS high_events
    FROM loads GROUP BY symbol
)
SELECT
    row_number() OVER (ORDER BY was_rated DESC, own.symbol) AS risk_id, own.symbol,
    sector AS related_sector,
    CASE WHEN before > 0.02 THEN 'High' WHEN before > 0.01 THEN 'Moderate' WHEN was_rated THEN 'Low'
    END AS previous_risk_level,
    risk_level, volatility, old_events, new_events, high_events
FROM per_symbol own
JOIN symbol_risks risk ON risk.symbol IS NOT DISTINCT FROM own.symbol
LEFT JOIN symbols ON symbols.symbol = own.symbol
