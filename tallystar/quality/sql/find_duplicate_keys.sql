WITH keyed(table_name, key_value, variant) AS (
    SELECT 'raw_customers', customer_id, to_json((customer_name, segment, region_name, registered_on))
    FROM raw_customers
    UNION ALL
    SELECT 'raw_products', product_id, to_json((category, subcategory, unit_cost, markup_pct)) FROM raw_products
    UNION ALL
    SELECT 'raw_expenses', expense_id, to_json((expense_date, amount, expense_type)) FROM raw_expenses
    UNION ALL
    SELECT 'fact_expenses', expense_id, to_json((date_key, amount, expense_type)) FROM fact_expenses
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT variant) AS variant_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
