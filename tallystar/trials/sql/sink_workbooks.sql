WITH written AS (
    SELECT * EXCLUDE (source_seq) REPLACE (
        date_trunc('second', sale_date) AS sale_date,
        date_trunc('second', expense_date) AS expense_date,
        nullif(customer_name, '') AS customer_name,
        nullif(segment, '') AS segment,
        nullif(region_name, '') AS region_name,
        nullif(category, '') AS category,
        nullif(subcategory, '') AS subcategory,
        nullif(status, '') AS status,
        nullif(expense_type, '') AS expense_type
    )
    FROM all_sheets
)
SELECT * FROM written WHERE concat(*COLUMNS(* EXCLUDE (sheet_name))) <> ''
