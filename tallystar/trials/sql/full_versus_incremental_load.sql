WITH placed AS (
    SELECT table_name, 'both' AS place FROM (FROM fully_loaded_star INTERSECT ALL FROM incrementally_loaded_star)
    UNION ALL SELECT table_name, 'first' FROM (FROM fully_loaded_star EXCEPT ALL FROM incrementally_loaded_star)
    UNION ALL SELECT table_name, 'second' FROM (FROM incrementally_loaded_star EXCEPT ALL FROM fully_loaded_star)
)
SELECT
    table_name,
    count(*) FILTER (place = 'both') AS rows_in_both,
    count(*) FILTER (place = 'first') AS rows_only_in_first,
    count(*) FILTER (place = 'second') AS rows_only_in_second
FROM unnest(['dim_customer', 'dim_product', 'fact_sales', 'fact_expenses']) names(table_name)
LEFT JOIN placed USING (table_name)
GROUP BY ALL
