-- How often each text stands in each raw column; every column also gets a null with no copies.
SELECT column_name, cell, count(*) AS copies
FROM raw_sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
UNION ALL
SELECT column_name, NULL, 0 FROM (DESCRIBE raw_sales)
