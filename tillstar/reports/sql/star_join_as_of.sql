WITH customer AS (
    SELECT DISTINCT ON (customer_id, order_date) *
    FROM (SELECT DISTINCT customer_id, order_date FROM stored_orders)
    JOIN stored_customers USING (customer_id)
    WHERE valid_from <= order_date AND (valid_to IS NULL OR valid_to > order_date)
    ORDER BY valid_from DESC
), product AS (
    SELECT DISTINCT ON (item_id, order_date) *
    FROM (SELECT DISTINCT item_id, order_date FROM stored_orders)
    JOIN stored_products USING (item_id)
    WHERE valid_from <= order_date AND (valid_to IS NULL OR valid_to > order_date)
    ORDER BY valid_from DESC
)
SELECT order_id, order_date, item_id, customer_id, total_amount,
    customer.valid_from AS customer_valid_from, age, zip,
    product.valid_from AS product_valid_from, sku, category
FROM stored_orders
LEFT JOIN customer USING (customer_id, order_date)
LEFT JOIN product USING (item_id, order_date)
