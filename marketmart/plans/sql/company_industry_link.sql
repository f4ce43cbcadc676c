SELECT symbol, clean_long_name AS long_name, exact_industry, industry_name FROM linked_companies
