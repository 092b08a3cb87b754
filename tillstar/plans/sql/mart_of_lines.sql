-- The mart of a relation named lines, in whole hundred-millionths so that rounding is exact.
SELECT category, payment_method, month, orders_count,
    sign(revenue) * ((abs(revenue) + 500000) // 1000000) / 100 AS total_revenue,
    sign(units) * ((abs(units) // unit_count + 500000) // 1000000) / 100 AS avg_quantity,
    sign(prices) * ((abs(prices) // price_count + 500000) // 1000000) / 100 AS avg_unit_price
FROM (
    SELECT category, payment_method, date_trunc('month', order_date)::TIMESTAMP AS month,
        count(DISTINCT order_id) AS orders_count,
        (sum(total_amount::DECIMAL(28, 8)) * 100000000)::HUGEINT AS revenue,
        (sum(TRY_CAST(quantity AS DECIMAL(28, 8))) * 100000000)::HUGEINT AS units,
        count(TRY_CAST(quantity AS DECIMAL(28, 8))) AS unit_count,
        (sum(TRY_CAST(unit_price AS DECIMAL(28, 8))) * 100000000)::HUGEINT AS prices,
        count(TRY_CAST(unit_price AS DECIMAL(28, 8))) AS price_count
    FROM lines
    GROUP BY 1, 2, 3
)
