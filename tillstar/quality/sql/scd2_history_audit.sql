WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY dimension, key_value ORDER BY valid_from) AS next
    FROM (
        SELECT 'dim_customers', customer_id, valid_from, valid_to FROM stored_customers
        UNION ALL
        SELECT 'dim_products', item_id, valid_from, valid_to FROM stored_products
    ) AS stored (dimension, key_value, valid_from, valid_to)
)
SELECT dimension, key_value, count(*) AS version_count,
    count(*) FILTER (valid_to IS NULL) AS open_versions,
    count(*) FILTER (valid_to < next) AS gap_count,
    count(next) FILTER (valid_to IS NULL OR valid_to > next) AS overlap_count,
    count(*) FILTER (valid_to <= valid_from) AS inverted_count
FROM versions
GROUP BY ALL
HAVING open_versions > 1 OR gap_count > 0 OR overlap_count > 0 OR inverted_count > 0
