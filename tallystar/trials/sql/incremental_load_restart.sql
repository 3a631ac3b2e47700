SELECT
    table_name,
    date_key,
    count(*) AS row_count,
    sum(coalesce(gross_revenue, amount)) AS amount,
    sum(profit) AS profit
FROM incrementally_loaded_star
WHERE table_name IN ('fact_sales', 'fact_expenses')
GROUP BY ALL
