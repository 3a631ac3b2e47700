SELECT * EXCLUDE (source_seq, sheet_rows), source_seq, sheet_rows FROM winning_customers
