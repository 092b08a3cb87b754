SELECT date_trunc('month', order_date)::DATE AS order_month, payment_method, count(*) AS line_count,
    coalesce(sum(total_amount) FILTER (status = 'complete'), 0) AS complete_revenue,
    coalesce(sum(total_amount) FILTER (status = 'canceled'), 0) AS canceled_revenue,
    coalesce(sum(total_amount) FILTER (status = 'refunded'), 0) AS refunded_revenue,
    coalesce(sum(total_amount) FILTER (status NOT IN ('complete', 'canceled', 'refunded')), 0)
        AS other_revenue,
    avg((status = 'canceled')::INTEGER) AS cancel_rate
FROM stored_orders
GROUP BY ALL
