WITH profiles AS (
    SELECT sector, industry, false AS is_new FROM companies WHERE sector IS NOT NULL
    UNION SELECT sector, industry, true FROM new_listings WHERE sector IS NOT NULL
),
offers AS (
    SELECT 'sector' AS member_level, sector AS member_name, NULL AS parent, is_new FROM profiles
    UNION SELECT 'industry', industry, sector, is_new FROM profiles WHERE industry IS NOT NULL
)
SELECT
    member_level, member_name,
    row_number() OVER (PARTITION BY member_level ORDER BY min(is_new), member_name) AS member_id,
    first(parent ORDER BY is_new, parent) AS parent_sector, min(is_new) AS is_new
FROM offers GROUP BY member_level, member_name
