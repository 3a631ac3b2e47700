SELECT expense_id, date_key, amount, expense_type FROM loadable_expenses
