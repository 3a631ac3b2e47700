WITH findings(check_name, violations) AS (
    SELECT 'repeated_product_id', count(product_id)
    FROM (SELECT product_id FROM raw_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'repeated_customer_id', count(*) FROM winning_customers WHERE sheet_rows > 1
    UNION ALL
    SELECT 'sale_without_customer', count(*) FROM loadable_sales ANTI JOIN complete_customers USING (customer_id)
    UNION ALL
    SELECT 'sale_without_product', count(*) FROM loadable_sales ANTI JOIN complete_products USING (product_id)
    UNION ALL
    SELECT 'sale_without_date', count(*) FROM loadable_sales WHERE date_key IS NULL
    UNION ALL
    SELECT 'expense_without_date', count(*) FROM loadable_expenses WHERE date_key IS NULL
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS loaded FROM findings
