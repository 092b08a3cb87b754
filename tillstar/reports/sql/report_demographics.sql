SELECT gender, CASE WHEN age >= 0 AND age < 120 THEN (floor(age / 10) * 10)::INTEGER END AS age_band,
    count(DISTINCT customer_id) AS customers_count, count(DISTINCT order_id) AS orders_count,
    sum(total_amount) AS revenue,
    sum(total_amount) / nullif(sum(sum(total_amount)) OVER (), 0) AS revenue_share
FROM stored_orders LEFT JOIN (${reports.current_customers}) USING (customer_id)
GROUP BY 1, 2
