SELECT date_key, customer_id, product_id, quantity, gross_revenue, total_cost, profit, status FROM loadable_sales
