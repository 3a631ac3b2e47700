WITH orphans(fact_table, dimension_table, key_value, amount) AS (
    SELECT 'fact_sales', 'dim_customer', customer_id, gross_revenue
    FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_sales', 'dim_product', product_id, gross_revenue
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'fact_sales', 'dim_date', date_key, gross_revenue FROM stored_sales WHERE calendar_date IS NULL
    UNION ALL
    SELECT 'fact_expenses', 'dim_date', date_key, amount FROM stored_expenses WHERE calendar_date IS NULL
)
SELECT fact_table, dimension_table, key_value, count(*) AS row_count, sum(amount) AS amount
FROM orphans
GROUP BY ALL
