WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS orders FROM (${models.basket_members})
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.orders, b.orders
HAVING count(*) >= 3
