WITH days AS (
    SELECT DISTINCT ON (item_id, order_date) item_id, order_date, unit_price
    FROM stored_orders
    WHERE item_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0 AND isfinite(unit_price)
    GROUP BY item_id, order_date, unit_price
    ORDER BY count(*) DESC, unit_price
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY order_date)
        - row_number() OVER (PARTITION BY item_id, unit_price ORDER BY order_date) AS island
    FROM days
)
SELECT item_id, min(order_date) AS first_date, max(order_date) AS last_date,
    count(*) AS selling_days, unit_price,
    lag(unit_price) OVER (PARTITION BY item_id ORDER BY min(order_date)) AS previous_price
FROM islands
GROUP BY item_id, unit_price, island
