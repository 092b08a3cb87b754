WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category AS mart, star,
        total_amount::DECIMAL(28, 8) AS amount
    FROM cleaned_feed
    LEFT JOIN (SELECT item_id, arg_max(category, row_id) AS star FROM cleaned_feed GROUP BY 1)
        USING (item_id)
), booked AS (
    SELECT order_month, category, amount,
        category IS NOT DISTINCT FROM mart AS in_mart, category IS NOT DISTINCT FROM star AS in_star
    FROM (
        SELECT *, mart AS category FROM lines
        UNION ALL
        SELECT *, star FROM lines WHERE star IS DISTINCT FROM mart
    )
)
SELECT order_month, category,
    sum(if(in_mart, amount, 0))::DOUBLE AS mart_revenue,
    count(*) FILTER (NOT in_star) AS lines_out,
    sum(if(in_star, 0, amount))::DOUBLE AS revenue_out,
    count(*) FILTER (NOT in_mart) AS lines_in,
    sum(if(in_mart, 0, amount))::DOUBLE AS revenue_in,
    sum(if(in_star, amount, 0))::DOUBLE AS star_revenue
FROM booked
GROUP BY ALL
