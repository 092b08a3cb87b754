SELECT order_id, item_id, count(*) AS deliveries,
    arg_min(status, row_id) AS first_status, arg_max(status, row_id) AS last_status,
    count(*) FILTER (status <> prior) AS status_changes,
    arg_max(total_amount, row_id) AS total_amount, arg_max(loaded_at, row_id) AS last_loaded_at
FROM (
    SELECT *, lag(status) OVER (PARTITION BY order_id, item_id ORDER BY row_id) AS prior
    FROM cleaned_feed WHERE item_id IS NOT NULL
)
GROUP BY order_id, item_id
