SELECT 'fact_sales' AS table_name, count(*) AS new_rows FROM appended_sales
UNION ALL
SELECT 'fact_expenses', count(*) FROM appended_expenses
