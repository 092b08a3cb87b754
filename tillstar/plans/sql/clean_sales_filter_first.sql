SELECT ${plans.cleaned_columns}
FROM (
    SELECT * FROM (${plans.checked_rows})
    WHERE defect IS NULL
    QUALIFY variant = min(variant) OVER (PARTITION BY order_id, item_id)
)
