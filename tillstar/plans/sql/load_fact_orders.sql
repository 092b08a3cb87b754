SELECT * FROM stored_orders
UNION ALL
SELECT ${plans.fact_columns} FROM cleaned_feed
