SELECT item_id, amount::DOUBLE AS revenue, revenue_rank, so_far / total AS cumulative_share,
    CASE WHEN so_far - amount < total * 0.8 THEN 'A'
        WHEN so_far - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS revenue_rank, sum(amount) OVER best AS so_far,
        sum(amount) OVER () AS total
    FROM (
        SELECT item_id, sum(total_amount::DECIMAL(28, 8)) AS amount
        FROM stored_orders WHERE item_id IS NOT NULL GROUP BY item_id HAVING amount > 0
    )
    WINDOW best AS (ORDER BY amount DESC, item_id)
)
