SELECT DISTINCT order_id, item_id FROM stored_orders WHERE item_id IS NOT NULL
