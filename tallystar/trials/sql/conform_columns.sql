SELECT
    source_seq,
    fecha AS sale_date,
    id_cliente AS customer_id,
    id_producto AS product_id,
    cantidad AS quantity,
    precio_unitario AS unit_price,
    estado AS status,
    caja
FROM text_sales
