SELECT
    feed, file_name,
    count(*) FILTER (record_no > 0) AS data_records,
    count(*) FILTER (record_no > 0 AND coalesce(record_text, '') = '') AS skipped,
    count(*) FILTER (record_id IN (SELECT record_id FROM accepted_records)) AS accepted,
    data_records - skipped - accepted AS rejected
FROM landing_records GROUP BY feed, file_name
