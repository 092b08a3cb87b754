SELECT grouping(category, payment_method, order_month)::INTEGER AS rollup_mask,
    category, payment_method, order_month, count(*) AS line_count,
    count(DISTINCT order_id) AS orders_count, sum(total_amount) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM stored_orders)
LEFT JOIN (${reports.current_products}) USING (item_id)
GROUP BY CUBE (category, payment_method, order_month)
HAVING count(*) > 0
