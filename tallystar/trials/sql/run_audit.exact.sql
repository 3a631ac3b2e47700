-- Everything but the run's id and time.
WITH
marks(table_name, mark) AS (
    VALUES
        ('dim_customer', NULL),
        ('dim_product', NULL),
        ('fact_sales', (FROM sales_mark)),
        ('fact_expenses', (FROM expenses_mark))
),
fates(table_name, dated_day, fate) AS (
    SELECT 'dim_customer', NULL, CASE
        WHEN source_seq NOT IN (SELECT source_seq FROM complete_customers) THEN 'dropped'
        WHEN source_seq NOT IN (SELECT source_seq FROM winning_customers) THEN 'skipped'
        WHEN customer_id IN (SELECT customer_id FROM dim_customer) THEN 'updated'
        ELSE 'inserted'
    END
    FROM raw_customers
    UNION ALL
    SELECT 'dim_product', NULL, CASE
        WHEN source_seq NOT IN (SELECT source_seq FROM complete_products) THEN 'dropped'
        WHEN source_seq NOT IN (SELECT source_seq FROM winning_products) THEN 'skipped'
        WHEN product_id IN (SELECT product_id FROM dim_product) THEN 'updated'
        ELSE 'inserted'
    END
    FROM raw_products
    UNION ALL
    SELECT 'fact_sales', if(date_key IS NULL, NULL, day), CASE
        WHEN r.sale_date::DATE <= (FROM sales_mark) THEN 'skipped'
        WHEN day IS NULL THEN 'dropped'
        ELSE 'inserted'
    END
    FROM raw_sales r LEFT JOIN loadable_sales USING (source_seq)
    UNION ALL
    SELECT 'fact_expenses', if(date_key IS NULL, NULL, day), CASE
        WHEN r.expense_date::DATE <= (FROM expenses_mark) THEN 'skipped'
        WHEN day IS NULL THEN 'dropped'
        ELSE 'inserted'
    END
    FROM raw_expenses r LEFT JOIN loadable_expenses USING (source_seq)
)
SELECT
    table_name,
    count(fate) AS rows_read,
    count(*) FILTER (fate = 'dropped') AS rows_dropped,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(*) FILTER (fate = 'updated') AS rows_updated,
    mark AS mark_before,
    greatest(mark, max(dated_day) FILTER (fate = 'inserted')) AS mark_after
FROM marks LEFT JOIN fates USING (table_name)
GROUP BY table_name, mark
