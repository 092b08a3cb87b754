SELECT order_date,
    count(*) FILTER (NOT late) AS line_count, sum(if(late, 0, total_amount)) AS revenue,
    count(*) FILTER (late) AS late_lines, sum(if(late, total_amount, 0)) AS late_revenue
FROM (
    SELECT *, coalesce(order_date < (
        SELECT max(order_date) - 14 FROM cleaned_feed earlier
        WHERE earlier.loaded_at < feed.loaded_at
    ), false) AS late
    FROM cleaned_feed feed
    WHERE order_date IS NOT NULL
)
GROUP BY order_date
