SELECT order_month, category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY amount DESC, item_id)::INTEGER
        AS revenue_rank,
    item_id, sku, amount::DOUBLE AS revenue, orders_count
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category, item_id, sku,
        sum(total_amount::DECIMAL(28, 8)) AS amount, count(DISTINCT order_id) AS orders_count
    FROM stored_orders JOIN (${reports.current_products}) USING (item_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
