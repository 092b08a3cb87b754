SELECT DISTINCT ON (order_id, item_id) ${plans.fact_columns}
FROM cleaned_feed ORDER BY row_id DESC
