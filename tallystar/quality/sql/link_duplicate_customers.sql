WITH RECURSIVE
named AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(customer_name)), '[[:space:]]+', ' ', 'g'), ' ') AS name
    FROM winning_customers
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
)
SELECT customer_id, min(member) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
