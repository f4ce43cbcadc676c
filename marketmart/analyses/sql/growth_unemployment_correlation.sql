WITH rates AS (
    SELECT state_area AS city, round(avg(unemployment_rate)::DECIMAL(38, 10), 2)::DOUBLE AS rate
    FROM labor WHERE report_date = DATE '1976-01-01' GROUP BY ALL
),
pairs AS (
    SELECT
        sector, if(rate IS NULL, NULL, revenue_growth) AS y,
        if(revenue_growth IS NULL, NULL, rate) AS x
    FROM companies JOIN rates USING (city) WHERE sector IS NOT NULL
)
SELECT
    sector, count(x) AS company_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS growth_per_point
FROM pairs GROUP BY sector
