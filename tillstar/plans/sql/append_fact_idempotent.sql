SELECT * FROM stored_orders
UNION ALL
(SELECT DISTINCT ON (order_id, item_id) ${plans.fact_columns}
FROM cleaned_feed feed
WHERE NOT EXISTS (
    FROM stored_orders old
    WHERE old.order_id = feed.order_id AND old.item_id IS NOT DISTINCT FROM feed.item_id)
ORDER BY row_id)
