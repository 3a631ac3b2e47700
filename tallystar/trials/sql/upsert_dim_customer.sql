SELECT
    w.* EXCLUDE (source_seq, sheet_rows),
    CASE
        WHEN d.customer_id IS NULL THEN 'inserted'
        WHEN (w.customer_name, w.segment, w.region_name, w.registered_on)
            = (d.customer_name, d.segment, d.region_name, d.registered_on) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    sheet_rows
FROM winning_customers w LEFT JOIN dim_customer d USING (customer_id)
UNION ALL
SELECT *, 'kept', 0 FROM dim_customer ANTI JOIN winning_customers USING (customer_id)
