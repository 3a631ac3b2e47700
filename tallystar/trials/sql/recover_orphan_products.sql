WITH orphans AS (
    SELECT
        product_id,
        count(*) AS sale_count,
        nullif(sum(abs(quantity::BIGINT)), 0) AS units,
        (((200 * sum(abs(total_cost)))::HUGEINT + units) // (2 * units))::DECIMAL(38, 0) * 0.01 AS average_cost
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    GROUP BY product_id
)
SELECT
    product_id,
    coalesce(arg_max(category, source_seq), 'Unknown') AS category,
    coalesce(arg_max(subcategory, source_seq), 'Unknown') AS subcategory,
    coalesce(arg_max(unit_cost, source_seq), average_cost, 0) AS unit_cost,
    coalesce(arg_max(markup_pct, source_seq), 0) AS markup_pct,
    count(source_seq) > 0 AS in_sheet,
    sale_count
FROM orphans LEFT JOIN raw_products USING (product_id)
GROUP BY product_id, sale_count, average_cost
