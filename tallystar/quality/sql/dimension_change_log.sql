SELECT * FROM (
    SELECT
        'dim_customer' AS table_name,
        customer_id AS key_value,
        unnest(['customer_name', 'segment', 'region_name', 'registered_on']) AS column_name,
        unnest([d.customer_name, d.segment, d.region_name, d.registered_on::TEXT]) AS old_value,
        unnest([w.customer_name, w.segment, w.region_name, w.registered_on::TEXT]) AS new_value,
        source_seq
    FROM dim_customer d JOIN winning_customers w USING (customer_id)
    UNION ALL
    SELECT
        'dim_product',
        product_id,
        unnest(['category', 'subcategory', 'unit_cost', 'markup_pct']),
        unnest([d.category, d.subcategory, d.unit_cost::TEXT, d.markup_pct::TEXT]),
        unnest([w.category, w.subcategory, w.unit_cost::TEXT, w.markup_pct::TEXT]),
        source_seq
    FROM dim_product d JOIN winning_products w USING (product_id)
)
WHERE old_value <> new_value
