SELECT * FROM stored_orders old
WHERE NOT EXISTS (
    FROM cleaned_feed feed
    WHERE old.order_id = feed.order_id AND old.item_id IS NOT DISTINCT FROM feed.item_id)
UNION ALL
(${plans.last_deliveries})
