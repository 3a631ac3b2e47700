WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', registered_on)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, calendar_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(gross_revenue) AS gross_revenue
FROM fact_sales JOIN dim_date USING (date_key) JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
