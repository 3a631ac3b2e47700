SELECT 'raw_customers' AS table_name, * FROM complete_customers
UNION ALL BY NAME SELECT 'raw_products' AS table_name, * FROM complete_products
UNION ALL BY NAME SELECT 'raw_sales' AS table_name, * EXCLUDE (day) FROM complete_sales
UNION ALL BY NAME SELECT 'raw_expenses' AS table_name, * EXCLUDE (day) FROM complete_expenses
