WITH history AS (SELECT *, item_id AS version_key FROM stored_products)
FROM (${plans.uninterrupted_periods})
