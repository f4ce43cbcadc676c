WITH delivered AS MATERIALIZED (
    SELECT field[1] AS symbol, field[3] AS long_name, field[7] AS city, bare[10]::BIGINT AS cap
    FROM valid_records WHERE feed = 'companies' AND is_posted
),
listings AS (
    SELECT *, regexp_extract_all(trim(long_name, ' '), '[\pL\pN]+|[^\pL\pN]+') AS runs
    FROM delivered ANTI JOIN companies USING (symbol) WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY cap DESC, long_name, city) = 1
)
SELECT company_id, symbol, clean_long_name AS long_name, city AS headquarters FROM company_rows
UNION ALL
SELECT
    (SELECT count(*) FROM companies) + row_number() OVER (ORDER BY symbol), symbol,
    array_to_string([''] || list_transform(runs, lambda run: upper(run[1]) || lower(run[2:])), ''),
    city
FROM listings
