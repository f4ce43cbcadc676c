SELECT * FROM headquarters_stays
