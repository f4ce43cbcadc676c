SELECT
    ends.symbol, ends.trade_date, count(*) AS row_count,
    sum(volume * open_price) / nullif(sum(volume), 0) AS vwap,
    stddev_samp(change) / nullif(avg(close_price), 0) AS volatility
FROM (SELECT DISTINCT symbol, trade_date FROM facts) ends
JOIN facts ON facts.symbol = ends.symbol
    AND facts.trade_date BETWEEN ends.trade_date - 29 AND ends.trade_date
GROUP BY ALL
