WITH active AS (
    SELECT customer_id FROM stored_orders WHERE order_date >= DATE '2019-07-01'
    UNION
    SELECT customer_id FROM stored_customers WHERE customer_since >= DATE '2019-07-01'
)
SELECT * FROM stored_customers SEMI JOIN active USING (customer_id)
UNION ALL
SELECT * REPLACE (
    '' AS name_prefix, '' AS full_name, '' AS first_name, '' AS middle_initial, '' AS last_name,
    '' AS email, '' AS social_security_number, '' AS phone, '' AS user_name
)
FROM stored_customers ANTI JOIN active USING (customer_id)
