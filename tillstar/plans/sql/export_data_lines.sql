WITH split AS (${plans.export_fields})
SELECT line.file_name, line.fields, header.fields AS spelling,
    list_transform(header.fields, lambda name: lower(name)) AS names
FROM split line JOIN split header ON header.file_name = line.file_name AND header.line_no = 1
WHERE line.line_no <> 1 AND trim(line.line_text, ' ') <> ''
