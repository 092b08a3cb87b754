SELECT ${plans.fact_columns}
FROM (${plans.clean_sales})
