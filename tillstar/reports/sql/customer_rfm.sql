SELECT customer_id, recency_days, orders_count, amount::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // customers)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // customers)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // customers)::INTEGER AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders_count, sum(total_amount::DECIMAL(28, 8)) AS amount,
        count(*) OVER () AS customers
    FROM (${reports.purchases})
    GROUP BY customer_id
)
