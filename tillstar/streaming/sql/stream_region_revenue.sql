SELECT date_trunc('week', order_date)::DATE AS week_start, place.region, place.state,
    count(*) AS line_count, sum(total_amount) AS revenue
FROM cleaned_feed LEFT JOIN stored_locations place USING (zip)
WHERE order_date IS NOT NULL
GROUP BY ALL
