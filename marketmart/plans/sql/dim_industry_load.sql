SELECT
    row_number() OVER (ORDER BY industry_name) AS industry_id, industry_name,
    (SELECT count(DISTINCT sector) FROM companies WHERE sector <= sector_name) AS sector_id,
    sector_name
FROM known_industries
