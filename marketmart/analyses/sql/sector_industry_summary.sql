SELECT
    sector_name, industry_name, count(*) AS number_of_companies,
    avg(fulltime_employees) AS average_employees
FROM linked_companies JOIN known_industries USING (industry_name) GROUP BY ALL ORDER BY ALL
