SELECT
    (3 - bit_count(grouping(sale_year, category, subcategory)))::INT AS depth,
    sale_year, category, subcategory,
    count(*) AS sale_count,
    sum(quantity)::BIGINT AS quantity,
    sum(gross_revenue) AS gross_revenue,
    sum(profit) AS profit
FROM (SELECT *, year(calendar_date)::INT AS sale_year FROM stored_sales) LEFT JOIN dim_product USING (product_id)
GROUP BY ROLLUP (sale_year, category, subcategory)
HAVING count(*) > 0
