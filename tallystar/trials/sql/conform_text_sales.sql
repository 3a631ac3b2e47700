WITH
cells AS (
    SELECT
        source_seq,
        nullif(nullif(nullif(nullif(trim(COLUMNS(* EXCLUDE (source_seq)), ' '), ''), 'NA'), 'N/A'), 'NULL')
    FROM text_sales
),
typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND fecha NOT LIKE '0000%'
            THEN try_cast(fecha[:10] AS DATE)
        END AS sale_date,
        try_cast(regexp_extract(id_cliente, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS customer_id,
        try_cast(regexp_extract(id_producto, '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS product_id,
        try_cast(regexp_extract(cantidad, '^(-?\d+)(\.0+)?$', 1) AS INT) AS quantity,
        try_cast(regexp_extract(precio_unitario, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 2)) AS unit_price
    FROM cells
)
SELECT
    source_seq, sale_date, customer_id, product_id, quantity, unit_price,
    estado AS status,
    CASE
        WHEN (fecha IS NOT NULL AND sale_date IS NULL)
            OR (id_cliente IS NOT NULL AND customer_id IS NULL)
            OR (id_producto IS NOT NULL AND product_id IS NULL)
            OR (cantidad IS NOT NULL AND quantity IS NULL)
            OR (precio_unitario IS NOT NULL AND unit_price IS NULL)
        THEN 'invalid'
        WHEN fecha || id_cliente || id_producto || cantidad || precio_unitario || estado || caja IS NULL
        THEN 'incomplete'
        ELSE 'clean'
    END AS outcome
FROM typed
