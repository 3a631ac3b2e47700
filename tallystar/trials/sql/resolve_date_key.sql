SELECT 'raw_sales' AS table_name, source_seq, date_key
FROM raw_sales LEFT JOIN dim_date ON calendar_date = sale_date::DATE
UNION ALL
SELECT 'raw_expenses', source_seq, date_key
FROM raw_expenses LEFT JOIN dim_date ON calendar_date = expense_date::DATE
