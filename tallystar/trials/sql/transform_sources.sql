SELECT 'raw_customers' AS table_name, * FROM complete_customers
UNION ALL BY NAME
SELECT 'raw_products' AS table_name, * FROM complete_products
UNION ALL BY NAME
SELECT
    'raw_sales' AS table_name,
    source_seq, day AS sale_date, customer_id, product_id, quantity, unit_price, unit_cost,
    gross_revenue, total_cost, profit, status
FROM loadable_sales
UNION ALL BY NAME
SELECT 'raw_expenses' AS table_name, * EXCLUDE (day) REPLACE (day AS expense_date) FROM complete_expenses
