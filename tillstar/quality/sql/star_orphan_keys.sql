SELECT dimension, key_value, problem, count(*) AS line_count, sum(total_amount) AS revenue
FROM (
    SELECT 'dim_customers', customer_id::VARCHAR, total_amount, CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN customer_id NOT IN (SELECT customer_id FROM stored_customers) THEN 'unknown'
        WHEN customer_id NOT IN (SELECT customer_id FROM (${reports.current_customers}))
            THEN 'retired' END
    FROM stored_orders
    UNION ALL
    SELECT 'dim_products', item_id::VARCHAR, total_amount, CASE
        WHEN item_id IS NULL THEN 'null_key'
        WHEN item_id NOT IN (SELECT item_id FROM stored_products) THEN 'unknown'
        WHEN item_id NOT IN (SELECT item_id FROM (${reports.current_products})) THEN 'retired' END
    FROM stored_orders
    UNION ALL
    SELECT 'dim_date', order_date::VARCHAR, total_amount, CASE
        WHEN order_date IS NULL THEN 'null_key'
        WHEN order_date NOT IN (SELECT date FROM stored_dates) THEN 'unknown' END
    FROM stored_orders
    UNION ALL
    SELECT 'dim_location', zip, total_amount,
        CASE WHEN zip NOT IN (SELECT zip FROM stored_locations) THEN 'unknown' END
    FROM stored_orders JOIN (${reports.current_customers}) USING (customer_id)
) AS checks (dimension, key_value, total_amount, problem)
WHERE problem IS NOT NULL
GROUP BY ALL
