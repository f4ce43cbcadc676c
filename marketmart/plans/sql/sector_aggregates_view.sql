SELECT
    sector, avg(fulltime_employees) AS avg_employees,
    median(market_cap::DOUBLE) AS median_market_cap
FROM companies GROUP BY sector
