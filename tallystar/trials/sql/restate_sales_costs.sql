SELECT
    product_id,
    count(*) AS changed_rows,
    sum(total_cost) AS old_cost,
    sum(quantity * unit_cost) AS new_cost,
    sum(profit) AS old_profit,
    sum(gross_revenue - quantity * unit_cost) AS new_profit
FROM fact_sales JOIN current_costs USING (product_id)
WHERE total_cost <> quantity * unit_cost
GROUP BY ALL
