SELECT *, count(*) AS copies FROM raw_sales GROUP BY ALL
