WITH members AS (
    SELECT customer_id, date_trunc('month', customer_since)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (${reports.current_customers})
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM stored_orders JOIN members USING (customer_id)
WHERE order_date >= cohort_month
GROUP BY 1, 2, 3
