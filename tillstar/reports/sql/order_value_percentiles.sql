SELECT order_month, count(*) AS orders_count, avg(lines) AS avg_lines,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM (
    SELECT date_trunc('month', min(order_date))::DATE AS order_month, count(*) AS lines,
        sum(total_amount::DECIMAL(28, 8))::DOUBLE AS value
    FROM stored_orders
    GROUP BY order_id
)
GROUP BY order_month
