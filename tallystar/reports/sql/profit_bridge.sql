-- Amounts are in whole cents, so that the rounding is exact.
WITH
sums AS (
    SELECT
        product_id,
        sum(if(year(calendar_date) = 2022, quantity, 0)) AS q0,
        sum(if(year(calendar_date) = 2023, quantity, 0)) AS q1,
        (100 * sum(if(year(calendar_date) = 2022, gross_revenue, 0)))::HUGEINT AS r0,
        (100 * sum(if(year(calendar_date) = 2023, gross_revenue, 0)))::HUGEINT AS r1,
        (100 * sum(if(year(calendar_date) = 2022, total_cost, 0)))::HUGEINT AS c0,
        (100 * sum(if(year(calendar_date) = 2023, total_cost, 0)))::HUGEINT AS c1
    FROM stored_sales
    WHERE year(calendar_date) IN (2022, 2023)
    GROUP BY ALL
),
effects AS (
    SELECT
        product_id,
        r0 - c0 AS profit_before,
        r1 - c1 AS profit_after,
        if(q0 > 0 AND q1 > 0, r1 - sign(r0) * ((2 * abs(r0) * q1 + q0) // (2 * q0)), 0) AS price_effect,
        if(q0 > 0 AND q1 > 0, sign(c0) * ((2 * abs(c0) * q1 + q0) // (2 * q0)) - c1, 0) AS cost_effect,
        profit_after - profit_before - price_effect - cost_effect AS volume_effect
    FROM sums
)
SELECT product_id, COLUMNS(* EXCLUDE (product_id))::DECIMAL(38, 0) * 0.01 FROM effects
