SELECT DISTINCT ON (customer_id) ${plans.customer_columns}
FROM (
    SELECT *, date_trunc('month', customer_since)::DATE AS customer_since_month
    FROM (${plans.clean_sales})
)
WHERE customer_id IS NOT NULL
ORDER BY
    order_date DESC NULLS LAST, order_id DESC NULLS LAST, ref_num DESC NULLS LAST,
    name_prefix DESC NULLS LAST, full_name DESC NULLS LAST, first_name DESC NULLS LAST,
    middle_initial DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
    age DESC NULLS LAST, email DESC NULLS LAST, customer_since DESC NULLS LAST,
    social_security_number DESC NULLS LAST, phone DESC NULLS LAST, user_name DESC NULLS LAST,
    zip DESC NULLS LAST
