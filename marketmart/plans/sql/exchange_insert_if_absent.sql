SELECT
    row_number() OVER (ORDER BY is_new, exchange_name) AS exchange_id, exchange_name,
    exchange_name[:3] || '_Code' AS exchange_code, sum(market_cap)::BIGINT AS market_cap,
    count(*)::INT AS number_of_listed_companies, is_new
FROM (
    SELECT *, false AS is_new FROM companies
    UNION ALL SELECT *, true FROM new_listings ANTI JOIN companies USING (exchange_name)
)
WHERE exchange_name IS NOT NULL GROUP BY exchange_name, is_new
