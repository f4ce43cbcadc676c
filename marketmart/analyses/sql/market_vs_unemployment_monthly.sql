SELECT market.*, unemployment_rate, coalesce(labor_rows, 0) AS labor_rows
FROM (
    SELECT
        date_trunc('month', trade_date)::DATE AS month_start, sum(volume)::BIGINT AS total_volume,
        avg(percent) AS avg_percent_change
    FROM facts GROUP BY ALL
) market
LEFT JOIN overall_rates USING (month_start)
