WITH profiles AS (
    FROM companies UNION ALL (
        SELECT * FROM new_listings ANTI JOIN companies USING (symbol) WHERE symbol IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY symbol
            ORDER BY market_cap DESC, long_name, city, short_name, sector, industry, exchange_name,
                fulltime_employees, long_business_summary, ebitda, revenue_growth
        ) = 1
    )
),
latest_corrections AS (
    SELECT * FROM corrections QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
trades AS (
    SELECT
        own.symbol, day,
        if(correction_id IS NULL, own.open_price, fix.open_price) AS opening,
        if(correction_id IS NULL, own.close_price, fix.close_price) AS closing,
        if(correction_id IS NULL, own.volume, fix.volume) AS shares,
        round((100 * (closing - opening) / nullif(opening, 0))::DECIMAL(38, 10), 2)::DOUBLE AS rise,
        if(shares IS NULL, NULL, rise) AS y, if(rise IS NULL, NULL, shares) AS x
    FROM (FROM stock_prices UNION ALL FROM listing_prices) own
    JOIN parsed_dates ON text = own.trade_date
    LEFT JOIN latest_corrections fix ON fix.symbol = own.symbol AND fix.trade_date = day
    WHERE year(day) BETWEEN 2000 AND 2030 AND own.symbol IN (SELECT symbol FROM profiles)
),
leaders AS (
    SELECT * FROM profiles WHERE sector IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC NULLS FIRST) <= 5
),
pairs AS (
    SELECT
        symbol, sector, TRY_CAST(unemployment_rate::VARCHAR AS DECIMAL(5, 2)) AS rate,
        TRY_CAST(revenue_growth::VARCHAR AS DECIMAL(5, 2)) AS growth
    FROM profiles JOIN labor ON city = state_area AND report_date = DATE '1976-01-01'
)
SELECT
    grain || '_volume' AS report, date_trunc(grain, day)::DATE::VARCHAR AS item,
    sum(shares)::DOUBLE AS value
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM trades) GROUP BY ALL
UNION ALL SELECT 'vwap', symbol, sum(shares * opening) / nullif(sum(shares), 0)
FROM trades GROUP BY symbol
UNION ALL SELECT 'price_volume', symbol, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL)
FROM trades GROUP BY symbol
UNION ALL SELECT 'sector_market_cap', sector, avg(market_cap) FROM leaders GROUP BY sector
UNION ALL SELECT 'sector_unemployment', sector, avg(rate)
FROM pairs WHERE sector IS NOT NULL GROUP BY sector
UNION ALL SELECT
    'bucket_growth', TRY_CAST(round(rate, 1) AS DECIMAL(3, 1))::VARCHAR,
    round(avg((growth * 100)::BIGINT)) / 100
FROM pairs GROUP BY 2
UNION ALL (
    SELECT 'top_growth', symbol, max(growth) FROM pairs
    WHERE symbol IS NOT NULL AND growth IS NOT NULL GROUP BY symbol ORDER BY 3 DESC, 2 LIMIT 10
)
