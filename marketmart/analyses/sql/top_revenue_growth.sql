SELECT (row_number() OVER (ORDER BY revenue_growth DESC, symbol))::INT AS rank_no, *
FROM (
    SELECT symbol, long_name, revenue_growth
    FROM companies WHERE symbol IS NOT NULL AND revenue_growth IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY revenue_growth DESC, long_name) = 1
)
QUALIFY rank_no <= 10
