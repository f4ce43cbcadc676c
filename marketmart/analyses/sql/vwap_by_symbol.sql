SELECT symbol, vwap, total_volume FROM fact_measures
