SELECT
    field[1] AS symbol, field[2] AS short_name, field[3] AS long_name, field[4] AS sector,
    field[5] AS industry, field[6] AS exchange_name, field[7] AS city,
    bare[8]::INT AS fulltime_employees, field[9] AS long_business_summary,
    bare[10]::BIGINT AS market_cap, bare[11]::BIGINT AS ebitda, bare[12]::DOUBLE AS revenue_growth
FROM accepted_records WHERE feed = 'companies'
