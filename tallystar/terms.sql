-- Terms that the SQL definitions share. A definition pays only for those that it names.
WITH
complete_sales AS (
    SELECT *, sale_date::DATE AS day FROM raw_sales WHERE COLUMNS(*) IS NOT NULL
),
complete_expenses AS (
    SELECT *, expense_date::DATE AS day FROM raw_expenses WHERE COLUMNS(*) IS NOT NULL
),
complete_customers AS (
    SELECT * FROM raw_customers WHERE COLUMNS(*) IS NOT NULL
),
complete_products AS (
    SELECT * FROM raw_products WHERE COLUMNS(*) IS NOT NULL
),

-- Each id's last complete sheet row.
winning_customers AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS sheet_rows
    FROM complete_customers
    QUALIFY source_seq = max(source_seq) OVER (PARTITION BY customer_id)
),
winning_products AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sheet_rows
    FROM complete_products
    QUALIFY source_seq = max(source_seq) OVER (PARTITION BY product_id)
),

-- The cost in each product's last sheet row, complete or not.
current_costs AS (
    SELECT product_id, unit_cost
    FROM raw_products
    QUALIFY source_seq = max(source_seq) OVER (PARTITION BY product_id)
),

-- The sheet rows that a load accepts, with their measures and date keys.
loadable_sales AS (
    SELECT
        s.*,
        date_key,
        unit_cost,
        (quantity * unit_price)::DECIMAL(18, 2) AS gross_revenue,
        (quantity * unit_cost)::DECIMAL(18, 2) AS total_cost,
        (quantity * (unit_price - unit_cost))::DECIMAL(18, 2) AS profit
    FROM complete_sales s
    JOIN current_costs USING (product_id)
    LEFT JOIN dim_date ON calendar_date = day
    WHERE unit_cost IS NOT NULL
),
loadable_expenses AS (
    SELECT e.*, date_key FROM complete_expenses e LEFT JOIN dim_date ON calendar_date = day
),

-- All stored facts, with their day and month where those are known.
stored_sales AS (
    SELECT f.*, calendar_date, date_trunc('month', calendar_date)::DATE AS month_start
    FROM fact_sales f LEFT JOIN dim_date USING (date_key)
),
stored_expenses AS (
    SELECT f.*, calendar_date, date_trunc('month', calendar_date)::DATE AS month_start
    FROM fact_expenses f LEFT JOIN dim_date USING (date_key)
),
sales_mark AS (SELECT max(calendar_date) AS mark FROM stored_sales),
expenses_mark AS (SELECT max(calendar_date) AS mark FROM stored_expenses),
appended_sales AS (SELECT * FROM loadable_sales WHERE coalesce(day > (FROM sales_mark), true)),
appended_expenses AS (SELECT * FROM loadable_expenses WHERE coalesce(day > (FROM expenses_mark), true)),

-- The four tables stacked: as stored, as a full load leaves them, and as an incremental load does.
stored_star AS (
    SELECT 'dim_customer' AS table_name, * FROM dim_customer
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM dim_product
    UNION ALL BY NAME SELECT 'fact_sales' AS table_name, * FROM fact_sales
    UNION ALL BY NAME SELECT 'fact_expenses' AS table_name, * FROM fact_expenses
),
sheet_star AS (
    SELECT
        table_name, customer_id, customer_name, segment, region_name, registered_on,
        product_id, category, subcategory, unit_cost, markup_pct,
        date_key, quantity, gross_revenue, total_cost, profit, status, expense_id, amount, expense_type, day
    FROM (
        SELECT 'dim_customer' AS table_name, * FROM winning_customers
        UNION ALL BY NAME SELECT 'dim_product' AS table_name, * FROM winning_products
        UNION ALL BY NAME SELECT 'fact_sales' AS table_name, * EXCLUDE (unit_cost) FROM loadable_sales
        UNION ALL BY NAME SELECT 'fact_expenses' AS table_name, * FROM loadable_expenses
    )
),
fully_loaded_star AS (SELECT * EXCLUDE (day) FROM sheet_star),
incrementally_loaded_star AS (
    SELECT * FROM stored_star
    WHERE CASE table_name
        WHEN 'dim_customer' THEN customer_id NOT IN (SELECT customer_id FROM winning_customers)
        WHEN 'dim_product' THEN product_id NOT IN (SELECT product_id FROM winning_products)
        ELSE true
    END
    UNION ALL BY NAME
    SELECT * EXCLUDE (day) FROM sheet_star
    WHERE coalesce(day > if(table_name = 'fact_sales', (FROM sales_mark), (FROM expenses_mark)), true)
),

-- The four sheets stacked, as they are.
all_sheets AS (
    SELECT 'Clientes' AS sheet_name, * FROM raw_customers
    UNION ALL BY NAME SELECT 'Productos' AS sheet_name, * FROM raw_products
    UNION ALL BY NAME SELECT 'Transacciones' AS sheet_name, * FROM raw_sales
    UNION ALL BY NAME SELECT 'Gastos' AS sheet_name, * FROM raw_expenses
),

-- What an export writes.
list_prices AS (
    SELECT *, unit_cost::DECIMAL(24, 2) * (1 + markup_pct * 0.01) AS list_price FROM dim_product
),
exported_sales AS (
    SELECT calendar_date, customer_id, product_id, quantity, list_price::DECIMAL(28, 6) AS unit_price, status
    FROM fact_sales JOIN dim_date USING (date_key) JOIN list_prices USING (product_id)
),
exported_expenses AS (
    SELECT expense_id, calendar_date, amount, expense_type FROM fact_expenses JOIN dim_date USING (date_key)
),
exported_sheets AS (
    SELECT 'Clientes' AS sheet_name, * FROM dim_customer
    UNION ALL BY NAME SELECT 'Productos' AS sheet_name, * FROM dim_product
    UNION ALL BY NAME SELECT 'Transacciones' AS sheet_name, * FROM exported_sales
    UNION ALL BY NAME SELECT 'Gastos' AS sheet_name, * FROM exported_expenses
)
