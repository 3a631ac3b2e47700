WITH sales AS (
    SELECT s.*, if(calendar_date IS NOT NULL, quantity * list_price, NULL) AS relisted, unit_cost
    FROM stored_sales s LEFT JOIN list_prices USING (product_id)
)
SELECT
    month_start,
    count(*) AS stored_rows,
    sum(gross_revenue) AS stored_revenue,
    sum(profit) AS stored_profit,
    count(relisted) AS reloaded_rows,
    coalesce(sum(relisted), 0) AS reloaded_revenue,
    coalesce(sum(relisted - quantity * unit_cost), 0) AS reloaded_profit
FROM sales
GROUP BY ALL
