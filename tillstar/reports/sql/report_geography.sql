SELECT CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END
        AS geo_level,
    region, state, count(DISTINCT customer_id) AS customers_count,
    count(DISTINCT order_id) AS orders_count, sum(total_amount) AS revenue
FROM stored_orders
LEFT JOIN (${reports.current_customers}) USING (customer_id)
LEFT JOIN stored_locations USING (zip)
GROUP BY ROLLUP (region, state)
