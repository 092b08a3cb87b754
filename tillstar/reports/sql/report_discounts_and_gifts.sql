SELECT category,
    CASE WHEN discount_percent BETWEEN 0 AND 100 THEN (ceil(discount_percent / 10) * 10)::INTEGER END
        AS discount_band,
    count(*) AS line_count, sum(discount_amount) AS discount_total, sum(total_amount) AS revenue,
    count(gift) AS gift_lines, coalesce(sum(gift), 0) AS free_units,
    coalesce(sum(gift * unit_price), 0) AS gift_value
FROM (
    SELECT *, if(isfinite(free_products) AND free_products > 1e-6, free_products, NULL) AS gift
    FROM stored_orders
)
LEFT JOIN (${reports.current_products}) USING (item_id)
GROUP BY ALL
