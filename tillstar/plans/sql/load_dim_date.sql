WITH batch AS (${plans.feed_dates})
SELECT * FROM stored_dates
WHERE date_key NOT IN (SELECT date_key FROM batch) AND month NOT IN (SELECT month FROM batch)
UNION ALL
SELECT * FROM batch
