SELECT * FROM company_reports
