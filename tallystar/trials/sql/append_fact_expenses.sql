SELECT * FROM fact_expenses
UNION ALL
SELECT expense_id, date_key, amount, expense_type FROM appended_expenses
