WITH stored(table_name, row_count) AS (
    SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
    UNION ALL SELECT 'fact_expenses', count(*) FROM fact_expenses
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
)
SELECT 'before' AS phase, * FROM stored
UNION ALL
SELECT 'after', table_name, if(table_name = 'dim_date', row_count, 0) FROM stored
