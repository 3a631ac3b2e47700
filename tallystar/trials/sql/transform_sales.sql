SELECT
    source_seq, day AS sale_date, customer_id, product_id, quantity, unit_price, unit_cost,
    gross_revenue, total_cost, profit, status
FROM loadable_sales
