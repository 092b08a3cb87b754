SELECT line.order_id, line.item_id, count(old.order_id) AS stored_rows,
    CASE WHEN count(old.order_id) = 0 THEN 'new'
        WHEN bool_or(line IS NOT DISTINCT FROM old) THEN 'unchanged'
        ELSE 'changed' END AS change_type,
    (max(line.total_amount::DECIMAL(28, 8))
        - coalesce(sum(old.total_amount::DECIMAL(28, 8)), 0))::DOUBLE AS revenue_delta
FROM (${plans.last_deliveries}) line
LEFT JOIN stored_orders old
    ON old.order_id = line.order_id AND old.item_id IS NOT DISTINCT FROM line.item_id
GROUP BY line.order_id, line.item_id
