WITH reports AS (
    SELECT * EXCLUDE (report_id), 1 AS load_no FROM labor
    UNION ALL SELECT *, 2 FROM posted_labor
),
means AS (
    SELECT
        state_area,
        round(avg(labor_force))::INT AS avg_labor_force,
        round(avg(employment))::INT AS avg_employment_level,
        round(avg(unemployment))::INT AS avg_unemployment_level,
        TRY_CAST(round(avg(unemployment_rate)::DECIMAL(38, 10), 2) AS DECIMAL(5, 2))
            AS avg_unemployment_rate
    FROM reports GROUP BY state_area
)
SELECT
    row_number() OVER (
        ORDER BY load_no, report_date, state_area, fips_code, population, labor_force,
            reports.unemployment_rate, employment, unemployment
    ) AS state_id,
    state_area AS state_name, labor_force AS labor_force_size, employment AS employment_level,
    unemployment AS unemployment_level,
    TRY_CAST(round(unemployment_rate::DECIMAL(38, 10), 2) AS DECIMAL(5, 2)) AS unemployment_rate,
    means.* EXCLUDE (state_area)
FROM reports LEFT JOIN means USING (state_area)
