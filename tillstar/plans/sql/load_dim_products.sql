WITH history AS (
    SELECT item_id AS id, category AS scope, valid_from, valid_to,
        struct_pack(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS state
    FROM stored_products
), batch AS (
    SELECT DISTINCT ON (item_id) item_id AS id, category AS scope,
        struct_pack(item_id, sku, category) AS state
    FROM cleaned_feed WHERE item_id IS NOT NULL ORDER BY row_id DESC
), covered AS (SELECT scope FROM batch)
${plans.merged_versions}
