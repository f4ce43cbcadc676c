SELECT
    sector, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS row_count,
    count(DISTINCT symbol) AS symbol_count, sum(volume)::BIGINT AS total_volume,
    avg(percent) AS avg_percent_change, sum(volume * open_price) / nullif(sum(volume), 0) AS vwap
FROM facts GROUP BY ALL
