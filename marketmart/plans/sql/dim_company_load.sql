SELECT
    company_id, symbol, clean_short_name AS short_name, clean_long_name AS long_name, sector,
    industry, exchange_name, city AS headquarters, fulltime_employees, long_business_summary
FROM company_rows
