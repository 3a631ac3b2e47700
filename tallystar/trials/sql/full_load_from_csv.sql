WITH
cells AS (
    SELECT source_seq, trim(COLUMNS('fecha|id_|cantidad|precio'), ' ')
    FROM text_sales
    WHERE COLUMNS(* EXCLUDE (source_seq)) NOT IN ('', 'NA', 'N/A', 'NULL')
),
sales AS (
    SELECT
        CASE
            WHEN fecha LIKE '0000%' OR fecha LIKE '%/0000' THEN NULL
            WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(fecha[:10] AS DATE)
            WHEN regexp_full_match(fecha, '\d\d/\d\d/\d{4}')
            THEN try_cast(fecha[7:] || '-' || fecha[4:5] || '-' || fecha[:2] AS DATE)
        END AS calendar_date,
        try_cast(regexp_extract(id_cliente, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS customer_id,
        try_cast(regexp_extract(id_producto, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS product_id,
        try_cast(regexp_extract(cantidad, '^-?\d+(\.\d{1,3}0*)?$') AS DECIMAL(18, 3))::DECIMAL(20, 3) AS quantity,
        try_cast(regexp_extract(precio_unitario, '^-?\d+(\.\d{1,6}0*)?$') AS DECIMAL(18, 6)) AS unit_price
    FROM cells
),
loaded AS (
    SELECT
        'fact_sales' AS table_name,
        date_key,
        (quantity * unit_price)::DECIMAL(38, 9) AS amount,
        (quantity * unit_cost)::DECIMAL(38, 9) AS total_cost
    FROM (SELECT * FROM sales JOIN current_costs USING (product_id) WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN dim_date USING (calendar_date)
    UNION ALL
    SELECT 'fact_expenses', date_key, amount, NULL
    FROM loadable_expenses WHERE expense_type NOT IN ('', 'NA', 'N/A', 'NULL')
    UNION ALL
    SELECT 'dim_product', NULL, arg_max(unit_cost, source_seq), NULL
    FROM complete_products WHERE COLUMNS('category') NOT IN ('', 'NA', 'N/A', 'NULL') GROUP BY product_id
    UNION ALL
    SELECT 'dim_customer', NULL, NULL, NULL
    FROM complete_customers WHERE COLUMNS('name|segment') NOT IN ('', 'NA', 'N/A', 'NULL') GROUP BY customer_id
)
SELECT table_name, date_key, count(*) AS row_count, sum(amount) AS amount, sum(total_cost) AS total_cost
FROM loaded GROUP BY ALL
