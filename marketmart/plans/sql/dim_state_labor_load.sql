WITH means AS (
    SELECT
        state_area,
        round(avg(labor_force))::INT AS avg_labor_force,
        round(avg(employment))::INT AS avg_employment_level,
        round(avg(unemployment))::INT AS avg_unemployment_level,
        TRY_CAST(round(avg(unemployment_rate)::DECIMAL(38, 10), 2) AS DECIMAL(5, 2))
            AS avg_unemployment_rate
    FROM labor GROUP BY state_area
)
SELECT
    report_id AS state_id, state_area AS state_name, labor_force AS labor_force_size,
    employment AS employment_level, unemployment AS unemployment_level,
    TRY_CAST(round(unemployment_rate::DECIMAL(38, 10), 2) AS DECIMAL(5, 2)) AS unemployment_rate,
    means.* EXCLUDE (state_area)
FROM labor LEFT JOIN means USING (state_area)
