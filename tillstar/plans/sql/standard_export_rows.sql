SELECT file_name,
    nullif(fields[1], '') AS order_id, nullif(fields[2], '') AS order_date,
    nullif(fields[3], '') AS status, nullif(fields[4], '') AS item_id,
    nullif(fields[5], '') AS sku, nullif(fields[6], '') AS qty_ordered,
    nullif(fields[7], '') AS price, nullif(fields[8], '') AS value,
    nullif(fields[9], '') AS discount_amount, nullif(fields[10], '') AS total,
    nullif(fields[11], '') AS category, nullif(fields[12], '') AS payment_method,
    nullif(fields[13], '') AS bi_st, nullif(fields[14], '') AS cust_id,
    nullif(fields[15], '') AS year, nullif(fields[16], '') AS month,
    nullif(fields[17], '') AS ref_num, nullif(fields[18], '') AS name_prefix,
    nullif(fields[19], '') AS first_name, nullif(fields[20], '') AS middle_initial,
    nullif(fields[21], '') AS last_name, nullif(fields[22], '') AS gender,
    nullif(fields[23], '') AS age, nullif(fields[24], '') AS full_name,
    nullif(fields[25], '') AS e_mail, nullif(fields[26], '') AS customer_since,
    nullif(fields[27], '') AS ssn, nullif(fields[28], '') AS phone,
    nullif(fields[29], '') AS place_name, nullif(fields[30], '') AS county,
    nullif(fields[31], '') AS city, nullif(fields[32], '') AS state,
    nullif(fields[33], '') AS zip, nullif(fields[34], '') AS region,
    nullif(fields[35], '') AS user_name, nullif(fields[36], '') AS discount_percent
FROM (${plans.export_data_lines})
WHERE names = ${plans.standard_header}
