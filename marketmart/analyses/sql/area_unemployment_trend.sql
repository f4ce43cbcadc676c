WITH months AS (
    SELECT
        state_area, date_trunc('month', report_date)::DATE AS month_start,
        avg(unemployment_rate) AS rate
    FROM labor WHERE unemployment_rate IS NOT NULL GROUP BY ALL
),
looking_back AS (
    SELECT
        state_area, own.month_start, other.rate,
        date_diff('month', other.month_start, own.month_start) AS age
    FROM months own JOIN months other USING (state_area) WHERE age BETWEEN 0 AND 12
)
SELECT
    state_area, month_start, max(rate) FILTER (age = 0) AS monthly_rate,
    max(rate) FILTER (age = 12) AS year_ago_rate, avg(rate) FILTER (age < 12) AS trailing_rate,
    (count(*) FILTER (age < 12))::INT AS trailing_months
FROM looking_back GROUP BY ALL
