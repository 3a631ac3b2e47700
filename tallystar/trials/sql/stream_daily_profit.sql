SELECT
    day AS calendar_date,
    count(gross_revenue) AS sale_count,
    coalesce(sum(gross_revenue), 0) AS gross_revenue,
    coalesce(sum(profit), 0) AS gross_profit,
    coalesce(sum(amount), 0) AS expenses,
    gross_profit - expenses AS net_profit
FROM (SELECT * FROM loadable_sales UNION ALL BY NAME SELECT * FROM loadable_expenses)
GROUP BY day
