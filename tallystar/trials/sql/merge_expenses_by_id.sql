WITH winners AS (
    SELECT expense_id, date_key, amount, expense_type
    FROM loadable_expenses
    QUALIFY source_seq = max(source_seq) OVER (PARTITION BY expense_id)
)
SELECT
    w.*,
    CASE
        WHEN count(f.expense_id) = 0 THEN 'inserted'
        WHEN count(*) = 1 AND bool_and(
            w.date_key IS NOT DISTINCT FROM f.date_key AND w.amount = f.amount AND w.expense_type = f.expense_type
        ) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM winners w LEFT JOIN fact_expenses f USING (expense_id)
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM fact_expenses ANTI JOIN winners USING (expense_id)
