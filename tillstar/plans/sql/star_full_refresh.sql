SELECT table_name, partition_value, count(*) AS row_count
FROM (
    SELECT 'dim_customers', strftime(arg_max_null(customer_since, row_id), '%Y-%m-01')
    FROM cleaned_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'dim_products', arg_max(category, row_id)
    FROM cleaned_feed WHERE item_id IS NOT NULL GROUP BY item_id
    UNION ALL
    SELECT 'dim_location', arg_max(region, row_id) FROM cleaned_feed GROUP BY zip
    UNION ALL
    SELECT 'dim_date', month FROM (${plans.feed_dates})
    UNION ALL
    SELECT 'fact_orders', month FROM cleaned_feed
) AS live (table_name, partition_value)
GROUP BY ALL
