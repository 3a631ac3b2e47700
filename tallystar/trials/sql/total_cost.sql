SELECT source_seq, quantity, unit_cost, quantity * unit_cost AS total_cost
FROM raw_sales LEFT JOIN current_costs USING (product_id)
