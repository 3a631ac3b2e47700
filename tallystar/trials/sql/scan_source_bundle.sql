SELECT * REPLACE (
    nullif(customer_name, '') AS customer_name,
    nullif(segment, '') AS segment,
    nullif(region_name, '') AS region_name,
    nullif(category, '') AS category,
    nullif(subcategory, '') AS subcategory,
    nullif(status, '') AS status,
    nullif(expense_type, '') AS expense_type
)
FROM all_sheets
