SELECT * FROM stored_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
