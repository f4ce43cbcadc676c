SELECT
    row_number() OVER (
        ORDER BY unemployment_rate DESC NULLS FIRST, market_cap DESC NULLS FIRST, symbol, state_area
    ) AS rank_no,
    symbol, state_area, market_cap, unemployment_rate
FROM company_reports
