SELECT order_id, order_date, item_id, customer_id, status, payment_method, quantity, total_amount,
    sku, category, gender, age, zip, city, state, region, quarter, day_of_week, is_weekend
FROM stored_orders
LEFT JOIN (${reports.current_products}) USING (item_id)
LEFT JOIN (${reports.current_customers}) USING (customer_id)
LEFT JOIN stored_locations USING (zip)
LEFT JOIN stored_dates ON date = order_date
