customer_id, ref_num, name_prefix, full_name, first_name, middle_initial, last_name, gender,
age, email, customer_since,
customer_since_month, social_security_number, phone, user_name, zip
