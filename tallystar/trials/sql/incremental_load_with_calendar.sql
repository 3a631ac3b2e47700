SELECT table_name, day AS calendar_date, count(*) AS row_count, sum(amount) AS amount, date_key IS NULL AS day_added
FROM (
    SELECT 'fact_sales' AS table_name, day, date_key, gross_revenue AS amount FROM appended_sales
    UNION ALL SELECT 'fact_expenses', day, date_key, amount FROM appended_expenses
)
GROUP BY ALL
