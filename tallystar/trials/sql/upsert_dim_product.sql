SELECT
    w.* EXCLUDE (source_seq, sheet_rows),
    CASE
        WHEN d.product_id IS NULL THEN 'inserted'
        WHEN (w.category, w.subcategory, w.unit_cost, w.markup_pct)
            = (d.category, d.subcategory, d.unit_cost, d.markup_pct) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    d.list_price::DECIMAL(28, 6) AS old_list_price,
    (w.unit_cost::DECIMAL(24, 2) * (1 + w.markup_pct * 0.01))::DECIMAL(28, 6) AS list_price
FROM winning_products w LEFT JOIN list_prices d USING (product_id)
UNION ALL
SELECT * EXCLUDE (list_price), 'kept', list_price::DECIMAL(28, 6), list_price::DECIMAL(28, 6)
FROM list_prices ANTI JOIN winning_products USING (product_id)
