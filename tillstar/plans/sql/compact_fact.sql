WITH kept AS (
    SELECT *, row_number() OVER (PARTITION BY month, order_id, item_id) AS variant
    FROM (SELECT DISTINCT * FROM stored_orders)
)
SELECT *
FROM (
    SELECT month, count(*) AS rows_before, sum(total_amount) AS revenue_before
    FROM stored_orders GROUP BY month
)
JOIN (
    SELECT month, count(*) AS rows_after, sum(total_amount) AS revenue_after,
        count(*) FILTER (variant = 2) AS conflicting_lines
    FROM kept GROUP BY month
) USING (month)
