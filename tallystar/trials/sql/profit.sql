SELECT
    source_seq,
    quantity * unit_price AS gross_revenue,
    quantity * unit_cost AS total_cost,
    gross_revenue - total_cost AS profit
FROM raw_sales LEFT JOIN current_costs USING (product_id)
