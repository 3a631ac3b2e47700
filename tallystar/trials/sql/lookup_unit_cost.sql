SELECT source_seq, product_id, unit_cost FROM raw_sales LEFT JOIN current_costs USING (product_id)
