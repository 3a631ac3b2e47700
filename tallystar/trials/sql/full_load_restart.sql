WITH
slots AS (
    SELECT phase, unnest(['dim_customer', 'dim_product', 'fact_sales', 'fact_expenses']) AS table_name
    FROM (VALUES ('stopped'), ('restarted')) phases(phase)
),
seen AS (
    SELECT 'stopped' AS phase, * FROM stored_star
    UNION ALL BY NAME SELECT 'restarted' AS phase, * FROM fully_loaded_star
)
SELECT
    phase,
    table_name,
    count(seen.phase) AS row_count,
    sum(coalesce(unit_cost, gross_revenue, amount)) AS amount,
    sum(profit) AS profit
FROM slots LEFT JOIN seen USING (phase, table_name)
GROUP BY ALL
