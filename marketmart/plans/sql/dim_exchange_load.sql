SELECT
    row_number() OVER (ORDER BY exchange_name) AS exchange_id, exchange_name,
    exchange_name[:3] || '_Code' AS exchange_code, 'NewYork' AS exchange_location,
    1993 AS established_year, 'Unknown CEO' AS exchange_ceo, sum(market_cap)::BIGINT AS market_cap,
    count(*)::INT AS number_of_listed_companies, 'No Description Available' AS exchange_description
FROM companies WHERE exchange_name IS NOT NULL GROUP BY exchange_name
