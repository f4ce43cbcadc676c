SELECT * FROM delivered_labor
