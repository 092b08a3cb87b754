-- Each raw row with its parsed cells, its place among its key's rows, and its defect.
SELECT *,
    row_number() OVER (PARTITION BY order_id, item_id ORDER BY
        order_date NULLS FIRST, status NULLS FIRST, sku NULLS FIRST, qty_ordered NULLS FIRST,
        price NULLS FIRST, value NULLS FIRST, discount_amount NULLS FIRST, total NULLS FIRST,
        category NULLS FIRST, payment_method NULLS FIRST, bi_st NULLS FIRST,
        cust_id NULLS FIRST, year NULLS FIRST, month NULLS FIRST, ref_num NULLS FIRST,
        name_prefix NULLS FIRST, first_name NULLS FIRST, middle_initial NULLS FIRST,
        last_name NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, full_name NULLS FIRST,
        e_mail NULLS FIRST, customer_since NULLS FIRST, ssn NULLS FIRST, phone NULLS FIRST,
        place_name NULLS FIRST, county NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
        zip NULLS FIRST, region NULLS FIRST, user_name NULLS FIRST,
        discount_percent NULLS FIRST
    ) AS variant,
    CASE
        WHEN order_id || order_date || item_id || qty_ordered || price IS NULL
            THEN 'null_required'
        WHEN '' IN (trim(order_id, ' '), trim(order_date, ' '), trim(item_id, ' '),
                trim(qty_ordered, ' '), trim(price, ' '))
            THEN 'blank_required'
        WHEN parsed_order_id IS NULL THEN 'bad_order_id'
        WHEN (abs(parsed_total - (parsed_value - parsed_discount_amount)) < 1e-6) IS NOT TRUE
            THEN 'total_mismatch'
    END AS defect
FROM (SELECT ${plans.with_parsed_cells} FROM raw_sales)
