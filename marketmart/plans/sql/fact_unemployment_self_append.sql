SELECT
    row_number() OVER (ORDER BY row_kind, fact_id, unemployment_rate_bucket) AS fact_id,
    row_kind, symbol, state_area, market_cap, sector, unemployment_rate, revenue_growth,
    unemployment_rate_bucket, average_revenue_growth
FROM (
    SELECT 'base' AS row_kind, * FROM company_reports
    UNION ALL BY NAME
    SELECT 'copy' AS row_kind, * EXCLUDE (sector, revenue_growth) FROM company_reports
    UNION ALL BY NAME
    SELECT 'summary' AS row_kind, * FROM rate_buckets
)
