SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
    count(DISTINCT order_id) AS orders_count, sum(total_amount) AS revenue
FROM stored_orders JOIN (${reports.current_products}) USING (item_id)
WHERE category IN ('Phones & Gadgets', 'Audio/Video', 'Café Supplies')
    AND payment_method IN ('card', 'wallet')
GROUP BY ALL
