SELECT
    sale_year,
    category,
    (row_number() OVER (PARTITION BY sale_year, category ORDER BY profit DESC, product_id))::INT AS profit_rank,
    product_id, quantity, gross_revenue, profit
FROM (
    SELECT
        year(calendar_date)::INT AS sale_year, category, product_id,
        sum(quantity)::BIGINT AS quantity,
        sum(gross_revenue) AS gross_revenue,
        sum(profit) AS profit
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id)
    GROUP BY ALL
)
QUALIFY profit_rank <= 5
