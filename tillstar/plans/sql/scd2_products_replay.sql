WITH history AS (
    SELECT item_id AS id, valid_from, valid_to,
        struct_pack(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS state
    FROM stored_products
), batches AS (
    SELECT DISTINCT ON (item_id, loaded_at) item_id AS id, loaded_at,
        struct_pack(item_id, sku, category) AS state
    FROM cleaned_feed WHERE item_id IS NOT NULL ORDER BY row_id DESC
)
${plans.replayed_versions}
