SELECT ${plans.cleaned_columns}
FROM (${plans.checked_rows})
WHERE variant = 1 AND defect IS NULL
