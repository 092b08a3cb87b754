SELECT DISTINCT ${plans.calendar_columns}
FROM cleaned_feed WHERE order_date IS NOT NULL
