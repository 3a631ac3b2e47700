WITH orphans AS (
    SELECT customer_id, count(*) AS sale_count, min(calendar_date) AS first_sale
    FROM stored_sales ANTI JOIN dim_customer USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(arg_max(customer_name, source_seq), 'Unknown') AS customer_name,
    coalesce(arg_max(segment, source_seq), 'Unknown') AS segment,
    coalesce(arg_max(region_name, source_seq), 'Unknown') AS region_name,
    coalesce(arg_max(registered_on, source_seq), first_sale, DATE '1970-01-01') AS registered_on,
    count(source_seq) > 0 AS in_sheet,
    sale_count
FROM orphans LEFT JOIN raw_customers USING (customer_id)
GROUP BY customer_id, sale_count, first_sale
