SELECT
    sector, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS row_count,
    count(*) FILTER (received_at::DATE > last_day(trade_date)) AS late_rows,
    sum(volume)::BIGINT AS total_volume, max(volume) AS max_row_volume
FROM facts GROUP BY ALL
