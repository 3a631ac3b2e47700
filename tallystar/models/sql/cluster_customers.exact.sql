-- Everything but the cluster.
SELECT
    customer_id,
    (FROM sales_mark) - max(calendar_date) AS recency_days,
    count(*) AS sale_count,
    sum(gross_revenue) AS gross_revenue
FROM stored_sales
WHERE calendar_date IS NOT NULL
GROUP BY customer_id
