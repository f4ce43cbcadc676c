SELECT * FROM sector_leaders
