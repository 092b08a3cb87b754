WITH RECURSIVE members AS MATERIALIZED (${models.basket_members}), limits AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(3, ceil(baskets / 2000)) AS least_count
    FROM members
), occurrences (order_id, items) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM members
    UNION ALL
    SELECT order_id, list_append(items, item_id)
    FROM occurrences JOIN members USING (order_id)
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= (SELECT least_count FROM limits)
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS item_count,
    count(*) AS orders_count, count(*) / (SELECT baskets FROM limits) AS support
FROM occurrences
WHERE len(items) > 0
GROUP BY items
