SELECT symbol, headquarters, move_id FROM moved_companies
