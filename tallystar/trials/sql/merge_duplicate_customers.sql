WITH RECURSIVE
named AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(customer_name)), '[[:space:]]+', ' ', 'g'), ' ') AS name
    FROM dim_customer
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM named a JOIN named b USING (name)
    WHERE name <> '' AND (a.region_name = b.region_name OR a.registered_on = b.registered_on)
),
reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM named
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
),
masters AS (SELECT customer_id, min(member) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL),
survivors AS (FROM dim_customer JOIN masters USING (customer_id) WHERE customer_id = master_id),
sales AS (
    SELECT
        coalesce(master_id, f.customer_id) AS customer_id,
        count(*) AS n,
        sum(gross_revenue) AS revenue,
        sum(profit) AS gain
    FROM fact_sales f LEFT JOIN masters USING (customer_id)
    GROUP BY 1
)
SELECT
    customer_id, customer_name, segment, region_name, registered_on, group_size,
    coalesce(n, 0) AS sale_count,
    coalesce(revenue, 0) AS gross_revenue,
    coalesce(gain, 0) AS profit
FROM survivors FULL JOIN sales USING (customer_id)
