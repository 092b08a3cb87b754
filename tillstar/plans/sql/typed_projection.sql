SELECT
    parsed_order_id AS order_id, parsed_order_date AS order_date, status,
    parsed_item_id AS item_id, sku, parsed_qty_ordered AS quantity,
    parsed_price AS unit_price, parsed_value AS line_value,
    parsed_discount_amount AS discount_amount, parsed_total AS total_amount, category,
    payment_method, bi_st, parsed_cust_id AS customer_id, parsed_year AS year, month,
    parsed_ref_num AS ref_num, name_prefix, first_name, middle_initial, last_name, gender,
    parsed_age AS age, full_name, e_mail AS email, parsed_customer_since AS customer_since,
    ssn AS social_security_number, phone, place_name, county, city, state, zip, region,
    user_name, parsed_discount_percent AS discount_percent,
    concat_ws(',',
        if(parsed_age IS NULL AND trim(age, ' ') <> '',
            'age', NULL),
        if(parsed_cust_id IS NULL AND trim(cust_id, ' ') <> '',
            'customer_id', NULL),
        if(parsed_customer_since IS NULL AND trim(customer_since, ' ') <> '',
            'customer_since', NULL),
        if(parsed_discount_amount IS NULL AND trim(discount_amount, ' ') <> '',
            'discount_amount', NULL),
        if(parsed_discount_percent IS NULL AND trim(discount_percent, ' ') <> '',
            'discount_percent', NULL),
        if(parsed_item_id IS NULL AND trim(item_id, ' ') <> '',
            'item_id', NULL),
        if(parsed_value IS NULL AND trim(value, ' ') <> '',
            'line_value', NULL),
        if(parsed_order_date IS NULL AND trim(order_date, ' ') <> '',
            'order_date', NULL),
        if(parsed_order_id IS NULL AND trim(order_id, ' ') <> '',
            'order_id', NULL),
        if(parsed_qty_ordered IS NULL AND trim(qty_ordered, ' ') <> '',
            'quantity', NULL),
        if(parsed_ref_num IS NULL AND trim(ref_num, ' ') <> '',
            'ref_num', NULL),
        if(parsed_total IS NULL AND trim(total, ' ') <> '',
            'total_amount', NULL),
        if(parsed_price IS NULL AND trim(price, ' ') <> '',
            'unit_price', NULL),
        if(parsed_year IS NULL AND trim(year, ' ') <> '',
            'year', NULL)
    ) AS failed_columns
FROM (SELECT ${plans.with_parsed_cells} FROM raw_sales)
