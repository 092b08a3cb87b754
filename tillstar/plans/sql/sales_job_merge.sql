WITH raw_sales AS MATERIALIZED (${plans.ingest_raw_csv}),
    lines AS MATERIALIZED (${plans.clean_sales})
SELECT * FROM (${plans.sales_job_end_to_end})
WHERE output_name NOT LIKE 'dim%' AND output_name != 'fact_orders'
UNION ALL (
    WITH cleaned_feed AS (
        SELECT * EXCLUDE (customer_since_month), 0 AS row_id, now()::TIMESTAMP AS loaded_at
        FROM (${plans.dim_customers})
    )
    SELECT 'dim_customers', count(*), NULL FROM (${plans.load_dim_customers})
) UNION ALL (
    WITH cleaned_feed AS (
        SELECT *, 0 AS row_id, now()::TIMESTAMP AS loaded_at FROM (${plans.dim_products})
    )
    SELECT 'dim_products', count(*), NULL FROM (${plans.load_dim_products})
) UNION ALL (
    WITH cleaned_feed AS (SELECT *, 0 AS row_id FROM lines)
    SELECT 'dim_location', count(*), NULL FROM (${plans.load_dim_location})
    UNION ALL SELECT 'dim_date', count(*), NULL FROM (${plans.load_dim_date})
    UNION ALL SELECT 'fact_orders', count(*), sum(total_amount) FROM (${plans.load_fact_orders})
)
