SELECT 'dim_customers' AS table_name, customer_since_month::VARCHAR AS partition_value,
    count(*) AS row_count, count(DISTINCT customer_id) AS key_count, NULL::DOUBLE AS revenue
FROM stored_customers GROUP BY 2
UNION ALL
SELECT 'dim_products', category, count(*), count(DISTINCT item_id), NULL
FROM stored_products GROUP BY 2
UNION ALL
SELECT 'dim_location', region, count(*), count(DISTINCT zip), NULL FROM stored_locations GROUP BY 2
UNION ALL
SELECT 'dim_date', month, count(*), count(DISTINCT date_key), NULL FROM stored_dates GROUP BY 2
UNION ALL
SELECT 'fact_orders', month, count(*), count(DISTINCT order_id), sum(total_amount)
FROM stored_orders GROUP BY 2
