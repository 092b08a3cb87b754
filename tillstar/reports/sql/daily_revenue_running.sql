WITH sales AS (
    SELECT category, order_date, sum(total_amount::DECIMAL(28, 8)) AS amount
    FROM stored_orders LEFT JOIN (${reports.current_products}) USING (item_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT category, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM sales
    ))::DATE AS day
    FROM (SELECT DISTINCT category FROM sales)
)
SELECT series.category, day AS order_date,
    sum(if(sales.order_date = day, amount, 0))::DOUBLE AS revenue,
    sum(if(sales.order_date > day - 7, amount, 0))::DOUBLE AS revenue_7d,
    sum(if(year(sales.order_date) = year(day), amount, 0))::DOUBLE AS revenue_ytd
FROM series
LEFT JOIN sales ON sales.category IS NOT DISTINCT FROM series.category AND sales.order_date <= day
GROUP BY series.category, day
