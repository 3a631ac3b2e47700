SELECT source_seq, quantity, unit_price, quantity * unit_price AS gross_revenue FROM raw_sales
