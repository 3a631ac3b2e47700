SELECT
    calendar_date,
    count(*) FILTER (in_sheet) AS sheet_rows,
    sum(if(in_sheet, gross_revenue, 0)) AS sheet_revenue,
    count(*) FILTER (NOT in_sheet) AS stored_rows,
    sum(if(in_sheet, 0, gross_revenue)) AS stored_revenue,
    CASE
        WHEN stored_rows = 0 THEN 'sheet_only'
        WHEN sheet_rows = 0 THEN 'stored_only'
        WHEN sheet_rows = stored_rows AND sheet_revenue = stored_revenue THEN 'match'
        ELSE 'differs'
    END AS verdict
FROM (
    SELECT day AS calendar_date, gross_revenue, true AS in_sheet FROM loadable_sales
    UNION ALL SELECT calendar_date, gross_revenue, false FROM stored_sales
)
GROUP BY calendar_date
