WITH mapped AS (
    SELECT *, list_transform(
        standard, lambda name: nullif(fields[list_position(names, name)], '')) AS cells
    FROM (SELECT *, ${plans.standard_header} AS standard FROM (${plans.export_data_lines}))
)
SELECT file_name,
    cells[1] AS order_id, cells[2] AS order_date, cells[3] AS status, cells[4] AS item_id,
    cells[5] AS sku, cells[6] AS qty_ordered, cells[7] AS price, cells[8] AS value,
    cells[9] AS discount_amount, cells[10] AS total, cells[11] AS category,
    cells[12] AS payment_method, cells[13] AS bi_st, cells[14] AS cust_id, cells[15] AS year,
    cells[16] AS month, cells[17] AS ref_num, cells[18] AS name_prefix,
    cells[19] AS first_name, cells[20] AS middle_initial, cells[21] AS last_name,
    cells[22] AS gender, cells[23] AS age, cells[24] AS full_name, cells[25] AS e_mail,
    cells[26] AS customer_since, cells[27] AS ssn, cells[28] AS phone,
    cells[29] AS place_name, cells[30] AS county, cells[31] AS city, cells[32] AS state,
    cells[33] AS zip, cells[34] AS region, cells[35] AS user_name,
    cells[36] AS discount_percent,
    nullif(array_to_string([
        spelling[i] || '=' || fields[i] FOR i IN range(1, len(names) + 1)
        IF NOT list_contains(standard, names[i]) AND fields[i] <> ''
    ], '|'), '') AS extra_fields
FROM mapped
