SELECT * FROM stored_dates
UNION ALL
SELECT DISTINCT ${plans.calendar_columns}
FROM stored_orders
WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date FROM stored_dates)
