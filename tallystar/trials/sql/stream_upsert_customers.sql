SELECT * EXCLUDE (source_seq, sheet_rows), source_seq AS last_seq FROM winning_customers
UNION ALL
SELECT *, NULL FROM dim_customer ANTI JOIN winning_customers USING (customer_id)
