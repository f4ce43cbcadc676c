WITH loads AS (
    SELECT symbol, trade_date, open_price, close_price, volume, 1 AS load_no FROM prices
    UNION ALL SELECT * EXCLUDE (delivery), 2 FROM posted_prices
)
SELECT
    row_number() OVER (ORDER BY load_no, trade_date, symbol, open_price, close_price, volume)
        AS fact_id,
    symbol, long_name, trade_date, open_price AS opening_price, close_price AS closing_price,
    close_price - open_price AS price_change,
    round((100 * price_change / nullif(open_price, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS price_change_percentage,
    volume, round(avg(volume) OVER own)::BIGINT AS average_daily_volume,
    sum(volume * open_price) OVER own / nullif(sum(volume) OVER own, 0) AS vwap, load_no
FROM loads JOIN symbols USING (symbol) WHERE year(trade_date) BETWEEN 2000 AND 2030
WINDOW own AS (PARTITION BY symbol)
