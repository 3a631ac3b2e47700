-- Applies the deliveries one by one: each step of the recursion finds the next delivery's mark.
WITH RECURSIVE
delivered AS (
    SELECT ntile(8) OVER (ORDER BY source_seq) AS delivery_no, source_seq, day, date_key, gross_revenue
    FROM raw_sales LEFT JOIN loadable_sales USING (source_seq)
),
marks(delivery_no, mark) AS (
    SELECT 1, mark FROM sales_mark
    UNION ALL
    SELECT delivery_no + 1, coalesce((
        SELECT max(day) FROM delivered d
        WHERE d.delivery_no = m.delivery_no AND date_key IS NOT NULL
            AND day <= DATE '2025-12-31' AND coalesce(day > m.mark, true)
    ), mark)
    FROM marks m WHERE delivery_no < 8
),
judged AS (
    SELECT *, CASE
        WHEN source_seq IS NULL THEN NULL
        WHEN day IS NULL THEN 'dropped'
        WHEN day > DATE '2025-12-31' THEN 'held'
        WHEN day <= mark THEN 'skipped'
        ELSE 'appended'
    END AS fate
    FROM marks LEFT JOIN delivered USING (delivery_no)
)
SELECT
    delivery_no::INT AS delivery_no,
    mark AS mark_before,
    count(*) FILTER (fate = 'dropped') AS rows_dropped,
    count(*) FILTER (fate = 'held') AS rows_held,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate = 'appended') AS rows_appended,
    coalesce(sum(gross_revenue) FILTER (fate = 'appended'), 0) AS gross_revenue
FROM judged
GROUP BY ALL
