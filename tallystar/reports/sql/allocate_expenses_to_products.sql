-- Amounts are in whole cents, so that the rounding is exact.
WITH
products AS (
    SELECT month_start, product_id, sum(gross_revenue) AS gross_revenue, sum(profit) AS gross_profit
    FROM stored_sales
    WHERE calendar_date IS NOT NULL
    GROUP BY ALL
),
spending AS (SELECT month_start, (100 * sum(amount))::HUGEINT AS spent FROM stored_expenses GROUP BY ALL),
running AS (
    SELECT
        *,
        (100 * greatest(gross_revenue, 0))::HUGEINT AS weight,
        sum(weight) OVER (PARTITION BY month_start ORDER BY product_id) AS so_far,
        nullif(sum(weight) OVER (PARTITION BY month_start), 0) AS whole,
        coalesce(sign(spent) * ((2 * abs(spent) * so_far + whole) // (2 * whole)), 0) AS allocated
    FROM products LEFT JOIN spending USING (month_start)
)
SELECT
    month_start, product_id, gross_revenue, gross_profit,
    (allocated - lag(allocated, 1, 0) OVER (PARTITION BY month_start ORDER BY product_id))::DECIMAL(38, 0) * 0.01
        AS allocated_expenses,
    gross_profit - allocated_expenses AS net_profit
FROM running
