SELECT
    ['segment_region', 'segment', 'region', 'all'][grouping(segment, region_name) + 1] AS grain,
    segment,
    region_name,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS sale_count,
    sum(gross_revenue) AS gross_revenue,
    sum(profit) AS profit
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY CUBE (segment, region_name)
HAVING count(*) > 0
