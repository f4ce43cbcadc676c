WITH pairs AS (
    SELECT
        symbol, if(volume IS NULL, NULL, reported_percent) AS y,
        if(reported_percent IS NULL, NULL, volume) AS x
    FROM facts
)
SELECT
    symbol, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS slope
FROM pairs GROUP BY symbol
