SELECT
    row_number() OVER (ORDER BY symbol) AS risk_id, symbol, 'Volatility' AS risk_type, risk_level,
    sector AS related_sector, volatility
FROM symbol_risks LEFT JOIN symbols USING (symbol)
