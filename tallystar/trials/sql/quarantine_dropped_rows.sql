WITH
cells AS (
    SELECT 'raw_sales' AS table_name, source_seq, to_json(t) AS cells FROM raw_sales t
    UNION ALL SELECT 'raw_customers', source_seq, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', source_seq, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_expenses', source_seq, to_json(t) FROM raw_expenses t
),
gaps AS (
    SELECT *, [name FOR name IN json_keys(cells) IF json_type(cells, name) = 'NULL'] AS names FROM cells
)
SELECT table_name, source_seq, 'null_cell' AS reason, array_to_string(names, ',') AS null_columns
FROM gaps
WHERE len(names) > 0
UNION ALL
SELECT 'raw_sales', source_seq, if(c.product_id IS NULL, 'unknown_product', 'no_cost'), ''
FROM complete_sales LEFT JOIN current_costs c USING (product_id)
WHERE unit_cost IS NULL
