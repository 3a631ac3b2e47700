SELECT 'raw_sales' AS table_name, source_seq, sale_date::DATE AS day FROM raw_sales
UNION ALL
SELECT 'raw_expenses', source_seq, expense_date::DATE FROM raw_expenses
