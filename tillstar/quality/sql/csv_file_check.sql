WITH split AS (${plans.export_fields}), lines AS (
    SELECT line.*, ${plans.standard_header} AS standard,
        coalesce(list_transform(header.fields, lambda name: lower(name)), []) AS names,
        line.line_no <> 1 AND trim(line.line_text, ' ') <> '' AS is_data
    FROM split line
    LEFT JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
)
SELECT file_name, names = standard AS header_ok,
    len([name FOR name IN standard IF NOT list_contains(names, name)]) AS missing_columns,
    len([name FOR name IN names IF NOT list_contains(standard, name)]) AS extra_columns,
    count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < len(names)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(names)) AS long_lines
FROM lines
GROUP BY file_name, names, standard
