WITH pending AS (
    SELECT
        s.*,
        date_key,
        if(listed IS NOT NULL, 'earlier_row', if(stored IS NOT NULL, 'warehouse', 'none')) AS cost_source,
        coalesce(listed, stored) AS unit_cost
    FROM complete_sales s
    ANTI JOIN (FROM current_costs WHERE unit_cost IS NOT NULL) USING (product_id)
    LEFT JOIN (
        SELECT product_id, arg_max(unit_cost, source_seq) AS listed
        FROM raw_products WHERE unit_cost IS NOT NULL GROUP BY ALL
    ) USING (product_id)
    LEFT JOIN (SELECT product_id, unit_cost AS stored FROM dim_product) USING (product_id)
    LEFT JOIN dim_date ON calendar_date = day
    WHERE coalesce(day > (FROM sales_mark), true)
)
SELECT
    source_seq, date_key, customer_id, product_id, quantity, status, cost_source, unit_cost,
    (quantity * unit_price)::DECIMAL(18, 2) AS gross_revenue,
    (quantity * unit_cost)::DECIMAL(18, 2) AS total_cost,
    (quantity * (unit_price - unit_cost))::DECIMAL(18, 2) AS profit
FROM pending
