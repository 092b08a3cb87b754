WITH lines AS (
    SELECT category, quantity AS y, discount_percent AS x
    FROM stored_orders JOIN (${reports.current_products}) USING (item_id)
    WHERE quantity > 0 AND isfinite(quantity) AND discount_percent BETWEEN 0 AND 100
), fits AS (
    SELECT category, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM lines GROUP BY category HAVING count(DISTINCT x) > 1
)
SELECT category, count(*) AS line_count, intercept, slope,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM lines LEFT JOIN fits USING (category)
GROUP BY category, intercept, slope
