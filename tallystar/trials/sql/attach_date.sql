SELECT * FROM fact_sales JOIN dim_date USING (date_key)
