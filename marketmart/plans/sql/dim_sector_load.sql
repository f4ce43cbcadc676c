SELECT
    row_number() OVER (ORDER BY sector) AS sector_id, sector AS sector_name,
    NULL::VARCHAR AS sector_description
FROM companies WHERE sector IS NOT NULL GROUP BY sector
