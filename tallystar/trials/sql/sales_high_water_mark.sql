SELECT mark FROM sales_mark
