SELECT
    year(trade_date)::INT AS trade_year, symbol, sum(volume)::BIGINT AS estimated_volume,
    (sum(sum(volume)) OVER (PARTITION BY trade_year))::BIGINT AS year_volume
FROM prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND volume > 0
GROUP BY trade_year, symbol QUALIFY 500 * estimated_volume >= year_volume
