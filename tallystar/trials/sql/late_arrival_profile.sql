WITH lags AS (
    SELECT table_name, (max(day) OVER (PARTITION BY table_name ORDER BY source_seq) - day)::INT AS days_late
    FROM (
        SELECT 'raw_sales' AS table_name, source_seq, sale_date::DATE AS day FROM raw_sales
        UNION ALL SELECT 'raw_expenses', source_seq, expense_date::DATE FROM raw_expenses
    )
    WHERE day <= DATE '2025-12-31'
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY table_name ORDER BY days_late)
        / sum(row_count) OVER (PARTITION BY table_name) AS share_within
FROM (SELECT table_name, days_late, count(*) AS row_count FROM lags GROUP BY ALL)
