WITH RECURSIVE identifiers AS MATERIALIZED (
    SELECT DISTINCT customer_id, unnest([
        'email ' || nullif(lower(email), ''),
        'phone ' || nullif(nullif(phone, ''), '000-000-0000'),
        'ssn ' || nullif(social_security_number, '')
    ]) AS identifier
    FROM stored_customers
), links AS MATERIALIZED (
    SELECT customer_id::VARCHAR AS source, identifier AS target FROM identifiers
    UNION ALL
    SELECT identifier, customer_id::VARCHAR FROM identifiers
), starts AS (
    SELECT customer_id FROM (
        SELECT *, min(customer_id) OVER (PARTITION BY identifier) AS smallest FROM identifiers
    )
    GROUP BY customer_id
    HAVING bool_and(identifier IS NULL OR customer_id = smallest)
), reached (node, origin) AS (
    SELECT customer_id::VARCHAR, customer_id FROM starts
    UNION
    SELECT target, origin FROM reached JOIN links ON source = node
), labelled AS (
    SELECT customer_id, min(origin) AS cluster_id
    FROM (SELECT DISTINCT customer_id FROM stored_customers)
    JOIN reached ON node = customer_id::VARCHAR
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
