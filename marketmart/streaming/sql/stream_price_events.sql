SELECT event_name, event_date, impact, open_price, close_price, absolute_change FROM price_events
