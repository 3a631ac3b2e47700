SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS row_count,
    sum(gross_revenue) AS gross_revenue,
    sum(total_cost) AS total_cost,
    sum(profit) AS profit
FROM (
    SELECT calendar_date AS day, gross_revenue, total_cost, profit
    FROM stored_sales
    WHERE calendar_date IS NULL OR calendar_date NOT BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
    UNION ALL
    SELECT day, gross_revenue, total_cost, profit
    FROM loadable_sales
    WHERE date_key IS NOT NULL AND day BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
)
GROUP BY ALL
