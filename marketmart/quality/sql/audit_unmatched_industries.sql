SELECT industry, count(*) AS company_rows
FROM companies ANTI JOIN known_industries ON industry = industry_name GROUP BY industry
