SELECT
    order_id, order_date, status, item_id, sku, qty_ordered, price, value, discount_amount,
    total, category, payment_method, bi_st, cust_id, year, month, ref_num, name_prefix,
    first_name, middle_initial, last_name, gender, age, full_name, e_mail, customer_since, ssn,
    phone, place_name, county, city, state, zip, region, user_name, discount_percent
FROM (${plans.checked_rows})
WHERE variant = 1
