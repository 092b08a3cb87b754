WITH visits AS (SELECT DISTINCT customer_id, order_date FROM (${reports.purchases}))
SELECT report_date,
    count(DISTINCT customer_id) FILTER (order_date = report_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (order_date > report_date - 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
    FROM visits
) AS calendar (report_date)
LEFT JOIN visits ON order_date BETWEEN report_date - 89 AND report_date
GROUP BY report_date
