-- Everything but the number of files.
SELECT
    sheet_name,
    date_trunc('month', calendar_date)::DATE AS month_start,
    count(*) AS row_count,
    sum(coalesce(quantity * unit_price, amount, unit_cost)) AS amount
FROM exported_sheets
GROUP BY ALL
