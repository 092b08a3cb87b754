WITH months AS (
    SELECT order_month, sum(total_amount) AS revenue, count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS customers_count,
        count(DISTINCT customer_id) FILTER (order_date = first_day) AS new_customers
    FROM (
        SELECT *, date_trunc('month', order_date)::DATE AS order_month,
            min(order_date) OVER (PARTITION BY customer_id) AS first_day
        FROM stored_orders WHERE order_date IS NOT NULL
    )
    GROUP BY order_month
)
SELECT this.*, this.revenue / this.orders_count AS avg_order_value,
    last_month.revenue AS previous_month_revenue, last_year.revenue AS previous_year_revenue
FROM months this
LEFT JOIN months last_month ON last_month.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.order_month = this.order_month - INTERVAL 1 YEAR
