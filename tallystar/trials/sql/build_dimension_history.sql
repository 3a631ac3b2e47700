WITH
lined_up AS (
    SELECT 'dim_customer' AS table_name, customer_id AS key_value, *
    FROM (FROM dim_customer UNION ALL BY NAME FROM complete_customers)
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, product_id AS key_value, *
    FROM (FROM dim_product UNION ALL BY NAME FROM complete_products)
),
starts AS (
    SELECT * FROM (
        SELECT
            *,
            (customer_name, segment, region_name, registered_on, category, subcategory, unit_cost, markup_pct) AS state
        FROM lined_up
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY table_name, key_value ORDER BY source_seq NULLS FIRST)
)
SELECT
    table_name, key_value,
    (row_number() OVER in_order)::INT AS version_no,
    source_seq AS from_seq,
    lead(source_seq) OVER in_order AS to_seq,
    to_seq IS NULL AS is_current,
    customer_name, segment, region_name, registered_on, category, subcategory, unit_cost, markup_pct
FROM starts
WINDOW in_order AS (PARTITION BY table_name, key_value ORDER BY source_seq NULLS FIRST)
