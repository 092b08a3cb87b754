SELECT DISTINCT ON (item_id) item_id, sku, category
FROM (${plans.clean_sales})
WHERE item_id IS NOT NULL
ORDER BY
    order_date DESC NULLS LAST, order_id DESC NULLS LAST, sku DESC NULLS LAST,
    category DESC NULLS LAST
