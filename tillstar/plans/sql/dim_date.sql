SELECT DISTINCT ${plans.calendar_columns}
FROM (${plans.clean_sales})
WHERE order_date IS NOT NULL
