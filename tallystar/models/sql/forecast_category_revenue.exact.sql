-- Everything but the forecast itself.
WITH
sold AS (SELECT * FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_id)),
last_day AS (SELECT max(calendar_date) FROM sold),
test_days AS (
    SELECT category, (FROM last_day) - unnest(range(28))::INT AS day
    FROM (SELECT DISTINCT category FROM sold WHERE calendar_date <= (FROM last_day) - 28)
)
SELECT
    category,
    day AS calendar_date,
    sum(if(sold.calendar_date = day, gross_revenue, 0)) AS actual_revenue,
    sum(if(sold.calendar_date = day - 28, gross_revenue, 0)) AS naive_revenue
FROM test_days JOIN sold USING (category)
GROUP BY category, day
