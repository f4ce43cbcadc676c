SELECT * FROM delivered_prices
