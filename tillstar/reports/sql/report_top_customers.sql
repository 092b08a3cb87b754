SELECT region,
    row_number() OVER (PARTITION BY region ORDER BY amount DESC, customer_id)::INTEGER
        AS revenue_rank,
    customer_id, full_name, amount::DOUBLE AS revenue, orders_count,
    amount / nullif(sum(amount) OVER (PARTITION BY region), 0) AS region_share
FROM (
    SELECT region, customer_id, full_name, sum(total_amount::DECIMAL(28, 8)) AS amount,
        count(DISTINCT order_id) AS orders_count
    FROM stored_orders
    JOIN (${reports.current_customers}) USING (customer_id)
    JOIN stored_locations USING (zip)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 20
