SELECT
    symbol, count(*) AS row_count, sum(volume * open_price) / nullif(sum(volume), 0) AS vwap,
    volatility, risk_level
FROM prices JOIN symbol_risks USING (symbol) GROUP BY ALL
