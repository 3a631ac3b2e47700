-- An added day's key is yyyymmdd within the first block of 100,000,000 that has no stored key.
WITH
seen(day) AS (
    SELECT calendar_date FROM dim_date
    UNION ALL SELECT sale_date::DATE FROM raw_sales
    UNION ALL SELECT expense_date::DATE FROM raw_expenses
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date FROM seen),
key_offset AS (
    SELECT min(block) * 100000000
    FROM range(10000) blocks(block)
    WHERE block NOT IN (SELECT date_key // 100000000 FROM dim_date)
)
SELECT
    calendar_date,
    coalesce(d.date_key, (FROM key_offset) + strftime(calendar_date, '%Y%m%d')::BIGINT) AS date_key,
    d.date_key AS stored_key,
    d.date_key IS NULL AS added
FROM days LEFT JOIN dim_date d USING (calendar_date)
