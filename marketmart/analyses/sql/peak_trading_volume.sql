SELECT
    grain, date_trunc(grain, trade_date)::DATE AS period_start,
    sum(volume)::BIGINT AS total_volume, max(volume) AS max_row_volume,
    (rank() OVER (PARTITION BY grain ORDER BY sum(volume) DESC))::INT AS volume_rank
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM facts)
GROUP BY grain, period_start
