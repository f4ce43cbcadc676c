SELECT
    sector, date_trunc('quarter', trade_date)::DATE AS quarter_start, count(*) AS priced_rows,
    count(*) FILTER (move > 0.05) AS high_events,
    count(*) FILTER (move > 0.005 AND move <= 0.05) AS moderate_events,
    avg((move > 0.005)::INT) AS event_share
FROM facts WHERE move IS NOT NULL GROUP BY ALL
