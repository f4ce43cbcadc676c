WITH RECURSIVE named AS (
    SELECT DISTINCT symbol, nullif(upper(trim(long_name, ' ')), '') AS name
    FROM (FROM companies UNION ALL FROM new_listings) WHERE symbol IS NOT NULL
),
reachable(symbol, other) AS (
    SELECT symbol, symbol FROM named
    UNION
    SELECT reachable.symbol, namesake.symbol
    FROM reachable JOIN named ON named.symbol = other JOIN named namesake USING (name)
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol
