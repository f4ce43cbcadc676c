SELECT
    symbol, exchange_name,
    EXISTS (FROM stock_prices WHERE stock_prices.symbol = companies.symbol) AS has_prices
FROM companies
