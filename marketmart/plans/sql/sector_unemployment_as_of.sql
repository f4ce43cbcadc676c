WITH rates AS (
    SELECT state_area, report_date, avg(unemployment_rate) AS rate
    FROM (FROM labor UNION ALL BY NAME FROM posted_labor)
    WHERE report_date IS NOT NULL AND unemployment_rate IS NOT NULL GROUP BY ALL
)
SELECT
    sector, report_date, count(*) AS symbol_count, count(*) FILTER (version_no > 1) AS moved_symbols,
    avg(rate) AS avg_unemployment_rate
FROM headquarters_stays JOIN symbols USING (symbol) JOIN rates ON state_area = headquarters
WHERE coalesce(valid_from <= report_date, true) AND coalesce(report_date < valid_to, true)
GROUP BY sector, report_date
