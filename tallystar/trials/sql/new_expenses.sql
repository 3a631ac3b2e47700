SELECT * FROM raw_expenses WHERE (FROM expenses_mark) IS NULL OR expense_date::DATE > (FROM expenses_mark)
