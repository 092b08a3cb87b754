WITH cells (dimension, key_value, attribute, value, row_id) AS (
    SELECT 'dim_customers', customer_id::VARCHAR, attribute, value, row_id
    FROM cleaned_feed UNPIVOT (value FOR attribute IN (full_name, gender, email, phone, zip))
    UNION ALL
    SELECT 'dim_products', item_id::VARCHAR, attribute, value, row_id
    FROM cleaned_feed UNPIVOT (value FOR attribute IN (sku, category))
    UNION ALL
    SELECT 'dim_location', zip, attribute, value, row_id
    FROM cleaned_feed UNPIVOT (value FOR attribute IN (place_name, county, city, state, region))
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, key_value, attribute, value) AS seen
    FROM cells WHERE key_value IS NOT NULL
)
SELECT dimension, key_value, attribute, count(DISTINCT value) AS value_count, count(*) AS row_count,
    first(value ORDER BY seen DESC, value) AS top_value, arg_max(value, row_id) AS latest_value
FROM weighed
GROUP BY ALL
HAVING value_count > 1
