SELECT * FROM fact_sales
UNION ALL
SELECT date_key, customer_id, product_id, quantity, gross_revenue, total_cost, profit, status FROM appended_sales
