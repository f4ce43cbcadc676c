SELECT
    row_number() OVER (ORDER BY sector) AS sector_id, sector AS sector_name,
    'Description of ' || sector AS sector_description,
    'SC-' || sector[:3] || '-' || min(symbol) AS sector_code,
    CASE
        WHEN avg(market_cap) > 1e12 THEN 'High Impact'
        WHEN avg(market_cap) >= 1e11 THEN 'Medium Impact'
        ELSE 'Low Impact'
    END AS sector_impact,
    CASE sector
        WHEN 'Technology' THEN 'Federal Communications Commission (FCC)'
        WHEN 'Healthcare' THEN 'Food and Drug Administration (FDA)'
        ELSE 'Generic Regulatory Body'
    END AS regulatory_body,
    string_agg(short_name, ', ' ORDER BY rank_no) AS key_companies,
    avg(market_cap) AS average_market_cap, avg(ebitda) AS average_ebitda
FROM sector_leaders WHERE sector IS NOT NULL GROUP BY sector
