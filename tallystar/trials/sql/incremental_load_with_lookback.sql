WITH
lags AS (
    SELECT table_name, (max(day) OVER (PARTITION BY table_name ORDER BY source_seq) - day)::INT AS days_late
    FROM (
        SELECT 'fact_sales' AS table_name, source_seq, sale_date::DATE AS day FROM raw_sales
        UNION ALL SELECT 'fact_expenses', source_seq, expense_date::DATE FROM raw_expenses
    )
    WHERE day <= DATE '2025-12-31'
),
covering AS (
    SELECT * FROM lags
    QUALIFY 100 * count(*) OVER (PARTITION BY table_name ORDER BY days_late)
        >= 98 * count(*) OVER (PARTITION BY table_name)
),
windows AS (
    SELECT table_name, mark, coalesce(min(days_late), 0) AS lookback_days
    FROM (
        SELECT 'fact_sales' AS table_name, mark FROM sales_mark
        UNION ALL SELECT 'fact_expenses', mark FROM expenses_mark
    )
    LEFT JOIN covering USING (table_name)
    GROUP BY ALL
),
afterwards AS (
    SELECT * FROM stored_star JOIN windows USING (table_name) LEFT JOIN dim_date USING (date_key)
    WHERE coalesce(calendar_date < mark - lookback_days, true)
    UNION ALL BY NAME
    SELECT * FROM sheet_star JOIN windows USING (table_name)
    WHERE coalesce(day > mark, true) OR (day >= mark - lookback_days AND date_key IS NOT NULL)
)
SELECT
    table_name, date_key, lookback_days,
    count(*) AS row_count,
    sum(coalesce(gross_revenue, amount)) AS amount,
    sum(profit) AS profit
FROM afterwards GROUP BY ALL
