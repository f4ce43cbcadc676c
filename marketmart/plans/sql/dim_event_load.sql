SELECT
    event_id, event_date, event_name, 'Significant Price Change' AS event_type, impact, open_price,
    close_price, absolute_change, DATE '2024-01-01' AS valid_from, DATE '2025-12-31' AS valid_to,
    true AS is_current
FROM price_events
