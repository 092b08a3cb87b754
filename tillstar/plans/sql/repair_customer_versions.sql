WITH history AS (SELECT *, customer_id AS version_key FROM stored_customers)
FROM (${plans.uninterrupted_periods})
