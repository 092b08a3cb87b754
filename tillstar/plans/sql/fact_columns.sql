order_id, order_date, status, item_id, quantity, free_products, unit_price, line_value,
discount_amount, total_amount, discount_percent, payment_method, bi_st, year, month, customer_id
