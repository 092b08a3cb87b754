-- A select list: the cleaned columns of a checked row.
parsed_order_id AS order_id,
parsed_order_date AS order_date,
coalesce(trim(status, ' '), '') AS status,
parsed_item_id AS item_id,
coalesce(trim(sku, ' '), '') AS sku,
parsed_qty_ordered AS quantity,
parsed_qty_ordered - parsed_value / nullif(parsed_price, 0) AS free_products,
parsed_price AS unit_price,
parsed_value AS line_value,
parsed_discount_amount AS discount_amount,
parsed_total AS total_amount,
coalesce(trim(category, ' '), '') AS category,
coalesce(trim(payment_method, ' '), '') AS payment_method,
coalesce(trim(bi_st, ' '), '') AS bi_st,
parsed_cust_id AS customer_id,
parsed_year AS year,
coalesce(trim(month, ' '), '') AS month,
parsed_ref_num AS ref_num,
coalesce(trim(name_prefix, ' '), '') AS name_prefix,
coalesce(trim(first_name, ' '), '') AS first_name,
coalesce(trim(middle_initial, ' '), '') AS middle_initial,
coalesce(trim(last_name, ' '), '') AS last_name,
coalesce(trim(gender, ' '), '') AS gender,
parsed_age AS age,
coalesce(trim(full_name, ' '), '') AS full_name,
coalesce(trim(e_mail, ' '), '') AS email,
parsed_customer_since AS customer_since,
coalesce(trim(ssn, ' '), '') AS social_security_number,
coalesce(trim(phone, ' '), '') AS phone,
coalesce(trim(place_name, ' '), '') AS place_name,
coalesce(trim(county, ' '), '') AS county,
coalesce(trim(city, ' '), '') AS city,
upper(coalesce(trim(state, ' '), '')) AS state,
coalesce(trim(zip, ' '), '') AS zip,
coalesce(trim(region, ' '), '') AS region,
coalesce(trim(user_name, ' '), '') AS user_name,
parsed_discount_percent AS discount_percent
