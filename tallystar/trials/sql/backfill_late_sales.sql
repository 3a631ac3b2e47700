WITH loaded AS (SELECT date_key, customer_id, product_id, quantity, count(*) AS copies FROM fact_sales GROUP BY ALL)
SELECT source_seq, date_key, customer_id, product_id, quantity, gross_revenue, total_cost, profit, status
FROM loadable_sales LEFT JOIN loaded USING (date_key, customer_id, product_id, quantity)
WHERE date_key IS NOT NULL AND day <= (FROM sales_mark)
QUALIFY coalesce(copies, 0)
    < row_number() OVER (PARTITION BY date_key, customer_id, product_id, quantity ORDER BY source_seq)
