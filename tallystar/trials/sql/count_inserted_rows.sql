SELECT 'fact_sales' AS table_name, count(*) AS rows_inserted FROM appended_sales
UNION ALL
SELECT 'fact_expenses', count(*) FROM appended_expenses
