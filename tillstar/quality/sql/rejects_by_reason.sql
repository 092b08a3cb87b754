SELECT if(variant > 1, 'duplicate', defect) AS reject_reason,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM raw_sales) AS row_share,
    coalesce(sum(TRY_CAST(parsed_total AS DECIMAL(28, 8))), 0)::DOUBLE AS stated_revenue
FROM (${plans.checked_rows})
WHERE reject_reason IS NOT NULL
GROUP BY reject_reason
