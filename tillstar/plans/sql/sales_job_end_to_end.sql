WITH raw_sales AS MATERIALIZED (${plans.ingest_raw_csv}),
    lines AS MATERIALIZED (${plans.clean_sales}),
    mart AS (${plans.mart_of_lines})
SELECT unnest(names) AS output_name, row_count, revenue
FROM (
    SELECT ['raw_table'], count(*), NULL::DOUBLE FROM raw_sales
    UNION ALL
    SELECT ['cleaned_folder', 'cleaned_table', 'fact_orders'], count(*), sum(total_amount) FROM lines
    UNION ALL SELECT ['mart_folder', 'mart_table'], count(*), sum(total_revenue) FROM mart
    UNION ALL SELECT ['dim_customers'], count(DISTINCT customer_id), NULL FROM lines
    UNION ALL SELECT ['dim_products'], count(DISTINCT item_id), NULL FROM lines
    UNION ALL SELECT ['dim_location'], count(DISTINCT zip), NULL FROM lines
    UNION ALL SELECT ['dim_date'], count(DISTINCT order_date), NULL FROM lines
) AS outputs (names, row_count, revenue)
