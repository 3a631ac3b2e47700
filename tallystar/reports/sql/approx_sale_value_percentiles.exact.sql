-- The values among which the percentiles are estimated.
SELECT category, list(gross_revenue) AS revenues
FROM fact_sales LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
