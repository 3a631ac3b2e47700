SELECT * EXCLUDE (source_seq, sheet_rows) FROM winning_products
