SELECT file_name, count(*) AS row_count, count(*) - count(order_id) AS null_order_ids,
    count(DISTINCT order_id) AS distinct_orders
FROM (${plans.standard_export_rows})
GROUP BY file_name
