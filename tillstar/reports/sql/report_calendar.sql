SELECT day.year, quarter, day_of_week, is_weekend, count(DISTINCT order_date) AS selling_days,
    count(DISTINCT order_id) AS orders_count, sum(total_amount) AS revenue,
    revenue / nullif(selling_days, 0) AS revenue_per_day
FROM stored_orders LEFT JOIN stored_dates day ON date = order_date
GROUP BY 1, 2, 3, 4
