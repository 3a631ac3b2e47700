-- strip_accents also removes marks outside U+0300 to U+036F, which Latin labels do not use.
WITH
labels(column_name, spelling) AS (
    SELECT 'status', status FROM raw_sales
    UNION ALL SELECT 'segment', segment FROM raw_customers
    UNION ALL SELECT 'region_name', region_name FROM raw_customers
    UNION ALL SELECT 'category', category FROM raw_products
    UNION ALL SELECT 'subcategory', subcategory FROM raw_products
    UNION ALL SELECT 'expense_type', expense_type FROM raw_expenses
),
counted AS (
    SELECT *, count(*) AS row_count, trim(lower(strip_accents(spelling)), ' ') AS folded
    FROM labels
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name, spelling, row_count,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS preferred
FROM counted
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
