SELECT *, gross_profit - expenses AS net_profit, net_profit / nullif(gross_revenue, 0) AS net_margin
FROM (
    SELECT
        month_start,
        coalesce(sum(gross_revenue), 0) AS gross_revenue,
        coalesce(sum(total_cost), 0) AS total_cost,
        coalesce(sum(profit), 0) AS gross_profit,
        coalesce(sum(amount), 0) AS expenses
    FROM (SELECT * FROM stored_sales UNION ALL BY NAME SELECT * FROM stored_expenses)
    GROUP BY ALL
)
