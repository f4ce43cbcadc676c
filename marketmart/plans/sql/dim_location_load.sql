SELECT
    report_id AS location_id, fips_code, state_area, 'United States' AS country, population,
    labor_force, unemployment_rate, report_date
FROM labor
