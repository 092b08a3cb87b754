SELECT DISTINCT ON (customer_id) * FROM stored_customers
WHERE valid_to IS NULL ORDER BY valid_from DESC
