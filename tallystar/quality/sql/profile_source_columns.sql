WITH
sheet_rows AS (
    SELECT 'raw_sales' AS table_name, source_seq, to_json(t) AS cells FROM raw_sales t
    UNION ALL SELECT 'raw_customers', source_seq, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', source_seq, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_expenses', source_seq, to_json(t) FROM raw_expenses t
),
sheet_columns AS (
    SELECT 'raw_sales' AS table_name, column_name, column_type FROM (DESCRIBE raw_sales)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_expenses', column_name, column_type FROM (DESCRIBE raw_expenses)
),
cells AS (
    SELECT
        *,
        json_extract_string(cells, column_name) AS cell,
        count(*) FILTER (cell IS NULL) OVER (PARTITION BY table_name, source_seq) AS gaps
    FROM sheet_columns LEFT JOIN sheet_rows USING (table_name)
    WHERE column_name <> 'source_seq'
)
SELECT
    table_name,
    column_name,
    count(source_seq) AS row_count,
    count(source_seq) - count(cell) AS null_count,
    count(*) FILTER (cell IS NULL AND gaps = 1) AS only_null_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM cells
GROUP BY ALL
