SELECT * FROM stored_locations WHERE zip NOT IN (SELECT zip FROM cleaned_feed)
UNION ALL
(SELECT DISTINCT ON (zip) zip, place_name, county, city, state, region
FROM cleaned_feed ORDER BY row_id DESC)
