WITH lagged AS (
    SELECT
        sector, date_trunc('month', trade_date) AS month, avg(percent) AS x,
        unnest(range(7))::INT AS lag_months
    FROM facts WHERE sector IS NOT NULL GROUP BY sector, month
),
pairs AS (
    SELECT sector, lag_months, x, later.unemployment_rate - earlier.unemployment_rate AS y
    FROM lagged
    LEFT JOIN overall_rates later ON later.month_start = month + to_months(lag_months)
    LEFT JOIN overall_rates earlier ON earlier.month_start = month + to_months(lag_months - 1)
)
SELECT
    sector, lag_months, count(x + y)::INT AS month_count, nullif(corr(y, x), 'NaN') AS correlation
FROM pairs GROUP BY ALL
