SELECT
    'fact_sales' AS table_name,
    date_key, customer_id, product_id, quantity, gross_revenue, total_cost, profit, status
FROM appended_sales
UNION ALL BY NAME
SELECT 'fact_expenses' AS table_name, expense_id, date_key, amount, expense_type FROM appended_expenses
