WITH days AS (
    SELECT DISTINCT ON (customer_id, order_date) customer_id, order_date, last_name, email, phone, zip
    FROM cleaned_feed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    ORDER BY row_id DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) - row_number()
        OVER (PARTITION BY customer_id, last_name, email, phone, zip ORDER BY order_date) AS island
    FROM days
)
SELECT customer_id, row_number() OVER runs AS version_no, last_name, email, phone, zip,
    min(order_date) AS valid_from, lead(min(order_date)) OVER runs AS valid_to,
    count(*) AS order_days
FROM islands
GROUP BY customer_id, last_name, email, phone, zip, island
WINDOW runs AS (PARTITION BY customer_id ORDER BY min(order_date))
