SELECT
    'dim_customer' AS table_name,
    customer_id AS key_value,
    source_seq,
    if(customer_id IN (SELECT customer_id FROM dim_customer), 'update', 'insert') AS action
FROM winning_customers
UNION ALL
SELECT
    'dim_product',
    product_id,
    source_seq,
    if(product_id IN (SELECT product_id FROM dim_product), 'update', 'insert')
FROM winning_products
