WITH classed AS (
    SELECT column_name, copies, regexp_full_match(cell, ' *[+-]?\d+ *') AS is_whole, CASE
        WHEN is_whole AND TRY_CAST(cell AS INTEGER) IS NOT NULL THEN 1
        WHEN is_whole AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(cell, ${plans.number_pattern}) THEN 3
        WHEN trim(cell, ' ') <> '' THEN 4
    END AS width
    FROM (${quality.raw_cells})
)
SELECT column_name,
    sum(if(width = 1, copies, 0))::BIGINT AS int_values,
    sum(if(width = 2, copies, 0))::BIGINT AS bigint_values,
    sum(if(width = 3, copies, 0))::BIGINT AS double_values,
    sum(if(width = 4, copies, 0))::BIGINT AS text_values,
    ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type
FROM classed
GROUP BY column_name
