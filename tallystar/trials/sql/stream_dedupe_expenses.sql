SELECT DISTINCT expense_id, day AS expense_date, amount, expense_type FROM complete_expenses
