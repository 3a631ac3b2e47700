-- Every customer's known figures, and whether they train the model or get a prediction.
SELECT
    customer_id,
    segment AS known_segment,
    (SELECT count(*) FROM raw_sales s WHERE s.customer_id = c.customer_id) AS sale_count,
    segment IS NOT NULL AND customer_id % 5 <> 0 AS trains
FROM raw_customers c
WHERE customer_id IS NOT NULL
QUALIFY source_seq = max(source_seq) OVER (PARTITION BY customer_id)
