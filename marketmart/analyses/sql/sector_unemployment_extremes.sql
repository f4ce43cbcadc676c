SELECT
    *,
    coalesce(avg_unemployment_rate = max(avg_unemployment_rate) OVER (), false) AS is_highest,
    coalesce(avg_unemployment_rate = min(avg_unemployment_rate) OVER (), false) AS is_lowest
FROM (
    SELECT
        sector, count(*) AS pair_count,
        round(avg((unemployment_rate * 1000000)::BIGINT)) / 1e6 AS avg_unemployment_rate
    FROM company_reports WHERE sector IS NOT NULL GROUP BY sector
)
