SELECT order_id, item_id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count,
    concat_ws(',',
        if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [sku]) > 1, 'sku', NULL),
        if(count(DISTINCT [qty_ordered]) > 1, 'qty_ordered', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [value]) > 1, 'value', NULL),
        if(count(DISTINCT [discount_amount]) > 1, 'discount_amount', NULL),
        if(count(DISTINCT [total]) > 1, 'total', NULL),
        if(count(DISTINCT [category]) > 1, 'category', NULL),
        if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
        if(count(DISTINCT [bi_st]) > 1, 'bi_st', NULL),
        if(count(DISTINCT [cust_id]) > 1, 'cust_id', NULL),
        if(count(DISTINCT [year]) > 1, 'year', NULL),
        if(count(DISTINCT [month]) > 1, 'month', NULL),
        if(count(DISTINCT [ref_num]) > 1, 'ref_num', NULL),
        if(count(DISTINCT [name_prefix]) > 1, 'name_prefix', NULL),
        if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
        if(count(DISTINCT [middle_initial]) > 1, 'middle_initial', NULL),
        if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [age]) > 1, 'age', NULL),
        if(count(DISTINCT [full_name]) > 1, 'full_name', NULL),
        if(count(DISTINCT [e_mail]) > 1, 'e_mail', NULL),
        if(count(DISTINCT [customer_since]) > 1, 'customer_since', NULL),
        if(count(DISTINCT [ssn]) > 1, 'ssn', NULL),
        if(count(DISTINCT [phone]) > 1, 'phone', NULL),
        if(count(DISTINCT [place_name]) > 1, 'place_name', NULL),
        if(count(DISTINCT [county]) > 1, 'county', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [state]) > 1, 'state', NULL),
        if(count(DISTINCT [zip]) > 1, 'zip', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL),
        if(count(DISTINCT [user_name]) > 1, 'user_name', NULL),
        if(count(DISTINCT [discount_percent]) > 1, 'discount_percent', NULL)
    ) AS differing_columns
FROM (${plans.dedupe_exact})
GROUP BY order_id, item_id
HAVING count(*) > 1
