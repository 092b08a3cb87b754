SELECT column_name,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
    sum(if(regexp_full_match(cell, ' *'), copies, 0))::BIGINT AS blank_count,
    sum(if(trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% '), copies, 0))::BIGINT
        AS padded_count,
    count(cell) AS distinct_count,
    max(length(cell)) AS max_length,
    first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (${quality.raw_cells})
GROUP BY column_name
