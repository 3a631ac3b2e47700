SELECT
    min(source_seq) AS first_seq,
    max(source_seq) AS last_seq,
    sale_date, customer_id, product_id, quantity, unit_price, status,
    count(*) AS row_count,
    sum(quantity * unit_price) - min(quantity * unit_price) AS excess_revenue
FROM complete_sales
GROUP BY ALL
HAVING row_count > 1
