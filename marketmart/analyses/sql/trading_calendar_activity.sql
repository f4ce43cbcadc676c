SELECT
    trade_date - DATE '1999-12-31' AS time_id, trade_date AS date, year(trade_date)::INT AS year,
    month(trade_date)::INT AS month, day(trade_date)::INT AS day,
    quarter(trade_date)::INT AS quarter, week(trade_date)::INT AS week_of_year,
    dayofweek(trade_date)::INT AS day_of_week, rpad(monthname(trade_date), 9, ' ') AS month_name,
    rpad(dayname(trade_date), 9, ' ') AS day_name, isodow(trade_date) > 5 AS is_weekend,
    count(*) AS row_count, count(*) FILTER (change > 0) AS advances,
    count(*) FILTER (change < 0) AS declines, sum(volume)::BIGINT AS total_volume
FROM facts GROUP BY trade_date
