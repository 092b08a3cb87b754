WITH lines AS (${plans.clean_sales})
${plans.mart_of_lines}
