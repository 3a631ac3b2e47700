SELECT product_id, unit_cost, markup_pct, list_price::DECIMAL(28, 6) AS list_price FROM list_prices
