SELECT DISTINCT ON (item_id) * FROM stored_products
WHERE valid_to IS NULL ORDER BY valid_from DESC
