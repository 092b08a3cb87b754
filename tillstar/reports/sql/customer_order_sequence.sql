SELECT customer_id, order_id, order_date, amount::DOUBLE AS order_value,
    row_number() OVER history AS order_no,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    (sum(amount) OVER history)::DOUBLE AS lifetime_revenue
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date,
        sum(total_amount::DECIMAL(28, 8)) AS amount
    FROM (${reports.purchases})
    GROUP BY customer_id, order_id
)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
