SELECT
    *,
    total_market_cap / nullif(sum(total_market_cap) OVER (PARTITION BY exchange_name), 0)
        AS cap_share
FROM (
    SELECT
        exchange_name, coalesce(risk_level, 'Unrated') AS risk_level, count(*) AS company_rows,
        sum(market_cap)::BIGINT AS total_market_cap
    FROM companies LEFT JOIN symbol_risks USING (symbol)
    WHERE exchange_name IS NOT NULL GROUP BY ALL
)
