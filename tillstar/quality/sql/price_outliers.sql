SELECT *, unit_price / median_price AS price_ratio
FROM (
    SELECT order_id, item_id, order_date, unit_price,
        median(unit_price) OVER item AS median_price, count(*) OVER item AS item_lines
    FROM stored_orders
    WHERE item_id IS NOT NULL AND unit_price > 0 AND isfinite(unit_price)
    WINDOW item AS (PARTITION BY item_id)
)
WHERE item_lines >= 5 AND (unit_price > 4 * median_price OR 4 * unit_price < median_price)
