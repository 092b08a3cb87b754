order_date AS date, strftime(order_date, '%Y%m%d')::BIGINT AS date_key, year(order_date) AS year,
'Q' || quarter(order_date) AS quarter, monthname(order_date) AS month,
dayname(order_date) AS day_of_week, isodow(order_date) > 5 AS is_weekend
