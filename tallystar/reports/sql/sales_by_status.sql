SELECT
    year(calendar_date)::INT AS sale_year,
    lower(trim(status, ' ')) AS status,
    count(*) AS sale_count,
    sum(gross_revenue) AS gross_revenue,
    sum(profit) AS profit,
    count(*) FILTER (quantity < 0) AS negative_count,
    count(*) FILTER (s.gross_revenue = 0) AS zero_count,
    count(*) FILTER (quantity > 0 AND s.profit < 0) AS loss_count
FROM stored_sales s
GROUP BY 1, 2
