WITH buyers AS (
    SELECT
        customer_id,
        count(*) AS sale_count,
        sum(gross_revenue) AS gross_revenue,
        sum(profit) AS profit,
        min(calendar_date) AS first_sale,
        max(calendar_date) AS last_sale
    FROM stored_sales
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER by_revenue AS revenue_rank,
    sum(gross_revenue) OVER by_revenue AS running_revenue,
    CASE
        WHEN gross_revenue <= 0 THEN 'C'
        WHEN running_revenue - gross_revenue < 0.80 * sum(greatest(gross_revenue, 0)) OVER () THEN 'A'
        WHEN running_revenue - gross_revenue < 0.95 * sum(greatest(gross_revenue, 0)) OVER () THEN 'B'
        ELSE 'C'
    END AS value_class
FROM buyers
WINDOW by_revenue AS (ORDER BY gross_revenue DESC, customer_id)
