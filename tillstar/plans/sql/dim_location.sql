SELECT DISTINCT ON (zip) zip, place_name, county, city, state, region
FROM (${plans.clean_sales})
WHERE zip IS NOT NULL
ORDER BY
    order_date DESC NULLS LAST, order_id DESC NULLS LAST, place_name DESC NULLS LAST,
    county DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
    region DESC NULLS LAST
