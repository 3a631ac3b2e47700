-- Four decimal places keep the mean of two middle values exact.
WITH
centred AS (
    SELECT *, median(amount::DECIMAL(24, 4)) OVER (PARTITION BY expense_type) AS middle FROM fact_expenses
),
norms AS (
    SELECT expense_type, middle, median(abs(amount - middle)) AS spread
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 20 AND spread > 0
)
SELECT
    source_seq, expense_id, expense_type, amount,
    middle::DOUBLE AS median_amount,
    spread::DOUBLE AS median_deviation
FROM raw_expenses JOIN norms USING (expense_type)
WHERE abs(amount - middle) > 10 * spread
