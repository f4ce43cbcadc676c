SELECT * FROM rate_buckets ORDER BY average_revenue_growth DESC NULLS FIRST
