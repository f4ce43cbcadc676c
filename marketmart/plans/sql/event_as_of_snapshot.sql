SELECT
    past.* EXCLUDE (valid_to, is_current), present.close_price AS current_close_price,
    present.version_no - past.version_no AS later_versions
FROM event_history past JOIN event_history present USING (event_name, event_date)
WHERE present.is_current
    AND past.valid_from <= DATE '2024-03-15' AND past.valid_to > DATE '2024-03-15'
