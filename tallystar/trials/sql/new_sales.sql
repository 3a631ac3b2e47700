SELECT * FROM raw_sales WHERE (FROM sales_mark) IS NULL OR sale_date::DATE > (FROM sales_mark)
