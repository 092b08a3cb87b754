SELECT customer_id, valid_from AS changed_at, attribute,
    lag(new_value) OVER (PARTITION BY customer_id, attribute ORDER BY valid_from) AS old_value,
    new_value
FROM stored_customers UNPIVOT (new_value FOR attribute IN (
    name_prefix, full_name, first_name, middle_initial, last_name, gender, email,
    social_security_number, phone, user_name, zip))
QUALIFY old_value <> new_value
