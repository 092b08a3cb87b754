WITH lines AS (SELECT * FROM cleaned_feed)
${plans.mart_of_lines}
