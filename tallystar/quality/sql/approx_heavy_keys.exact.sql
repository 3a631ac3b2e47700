-- The true number of rows of every id, heavy or not.
SELECT name AS column_name, value AS key_value, count(*) AS true_rows, (SELECT count(*) FROM raw_sales) AS total_rows
FROM (UNPIVOT raw_sales ON customer_id, product_id)
GROUP BY name, value
