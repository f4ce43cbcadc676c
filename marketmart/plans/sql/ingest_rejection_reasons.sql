WITH checked_fields(feed, position, name) AS (
    VALUES
        ('companies', 8, 'fulltime_employees'), ('companies', 10, 'market_cap'),
        ('companies', 11, 'ebitda'), ('companies', 12, 'revenue_growth'),
        ('prices', 1, 'trade_date'), ('prices', 3, 'close_price'), ('prices', 6, 'open_price'),
        ('prices', 7, 'volume'),
        ('labor', 3, 'report_date'), ('labor', 4, 'population'), ('labor', 5, 'labor_force'),
        ('labor', 6, 'employment'), ('labor', 7, 'unemployment'), ('labor', 8, 'unemployment_rate')
),
first_faults AS (
    SELECT record_id, 'bad_' || arg_min(name, position) AS fault
    FROM record_fields JOIN checked_fields USING (feed, position) WHERE NOT is_valid GROUP BY ALL
)
SELECT
    feed, coalesce(damage, fault) AS reason, count(*) AS rejected,
    count(DISTINCT file_name) AS file_count
FROM record_pieces LEFT JOIN first_faults USING (record_id) WHERE reason IS NOT NULL GROUP BY ALL
