SELECT
    *,
    coalesce(total_market_cap = max(total_market_cap) OVER (), false) AS is_highest,
    coalesce(total_market_cap = min(total_market_cap) OVER (), false) AS is_lowest
FROM (
    SELECT sector, count(*) AS company_rows, sum(market_cap)::BIGINT AS total_market_cap
    FROM companies WHERE sector IS NOT NULL GROUP BY sector
)
