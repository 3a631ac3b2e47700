WITH
sold AS (
    SELECT category, calendar_date, sum(gross_revenue) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id)
    GROUP BY ALL
),
days AS (
    SELECT
        category,
        unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM sold
    GROUP BY category
),
filled AS (
    SELECT days.*, coalesce(revenue, 0) AS gross_revenue FROM days LEFT JOIN sold USING (category, calendar_date)
)
SELECT
    *,
    sum(gross_revenue) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(gross_revenue) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
    sum(gross_revenue) OVER (PARTITION BY category, year(calendar_date) ORDER BY calendar_date) AS revenue_ytd
FROM filled
WINDOW in_order AS (PARTITION BY category ORDER BY calendar_date)
