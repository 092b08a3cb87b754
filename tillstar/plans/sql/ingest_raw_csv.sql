SELECT * EXCLUDE (file_name) FROM (${plans.standard_export_rows})
