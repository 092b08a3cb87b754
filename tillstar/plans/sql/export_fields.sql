SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%'
        THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
        ELSE field END
) AS fields
FROM export_lines
