SELECT company_id, symbol, headquarters, move_id FROM moved_companies
