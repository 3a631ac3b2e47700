SELECT
    table_name,
    coalesce(segment, category, status, expense_type) AS label,
    count(*) AS row_count,
    sum(coalesce(unit_cost, gross_revenue, amount)) AS amount,
    sum(profit) AS profit
FROM fully_loaded_star
GROUP BY ALL
