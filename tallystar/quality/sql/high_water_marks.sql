SELECT
    'fact_sales' AS table_name,
    max(calendar_date) AS mark,
    count(*) AS stored_rows,
    count(*) - count(calendar_date) AS undated_rows,
    (SELECT count(sale_date) FROM raw_sales WHERE coalesce(sale_date::DATE > (FROM sales_mark), true))
        AS waiting_rows
FROM stored_sales
UNION ALL
SELECT
    'fact_expenses',
    max(calendar_date),
    count(*),
    count(*) - count(calendar_date),
    (SELECT count(expense_date) FROM raw_expenses WHERE coalesce(expense_date::DATE > (FROM expenses_mark), true))
FROM stored_expenses
