-- SQL cannot open workbooks: this holds once the four raw tables are the workbooks' stacked sheets.
SELECT
    table_name,
    date_key,
    count(*) AS row_count,
    sum(coalesce(unit_cost, gross_revenue, amount)) AS amount,
    sum(total_cost) AS total_cost
FROM fully_loaded_star
GROUP BY ALL
