WITH months AS (
    SELECT month_start, expense_type, count(*) AS expense_count, sum(amount) AS amount
    FROM stored_expenses
    WHERE calendar_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    this.amount / nullif(sum(this.amount) OVER (PARTITION BY this.month_start), 0) AS month_share,
    earlier.amount AS amount_year_before
FROM months this
LEFT JOIN months earlier
    ON earlier.expense_type = this.expense_type AND earlier.month_start + INTERVAL 1 YEAR = this.month_start
