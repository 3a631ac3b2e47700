WITH
marks AS (
    SELECT 'fact_sales' AS table_name, mark FROM sales_mark
    UNION ALL SELECT 'fact_expenses', mark FROM expenses_mark
),
candidates AS (
    SELECT 'fact_sales' AS table_name, day, date_key FROM appended_sales
    UNION ALL SELECT 'fact_expenses', day, date_key FROM appended_expenses
)
SELECT
    table_name,
    mark AS mark_before,
    count(*) FILTER (day <= DATE '2025-12-31') AS rows_appended,
    count(*) FILTER (day > DATE '2025-12-31') AS rows_held,
    greatest(mark, max(day) FILTER (date_key IS NOT NULL AND day <= DATE '2025-12-31')) AS mark_after,
    greatest(mark, max(day) FILTER (date_key IS NOT NULL)) AS unguarded_mark
FROM marks LEFT JOIN candidates USING (table_name)
GROUP BY table_name, mark
