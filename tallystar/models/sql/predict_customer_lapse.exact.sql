-- Everything but the score.
SELECT customer_id, customer_id % 5 = 0 AS held_out, max(calendar_date) <= (FROM sales_mark) - 180 AS lapsed
FROM stored_sales
GROUP BY customer_id
HAVING min(calendar_date) <= (FROM sales_mark) - 180
