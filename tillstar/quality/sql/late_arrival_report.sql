SELECT loaded_at, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS row_count, sum(total_amount) AS revenue,
    count(*) FILTER (loaded_at > first_load) AS redelivered_rows,
    count(*) FILTER (delay > 30) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY order_id, item_id) AS first_load,
        loaded_at::DATE - order_date AS delay
    FROM cleaned_feed
)
GROUP BY ALL
