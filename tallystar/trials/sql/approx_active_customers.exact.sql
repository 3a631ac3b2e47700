-- The true numbers that the sketches estimate.
SELECT
    grain,
    CASE grain WHEN 'month' THEN month_start WHEN 'year' THEN date_trunc('year', month_start)::DATE END
        AS period_start,
    count(*) AS sale_count,
    count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM stored_sales WHERE calendar_date IS NOT NULL)
GROUP BY ALL
